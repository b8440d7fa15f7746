-- Gazetteer rows whose name occurs in the sales.
-- uses: drop_null_rows
SELECT lower(trim(city, ' ')) AS city_clean, city, lat, lng
FROM city_gazetteer
WHERE lower(trim(city, ' ')) IN (SELECT lower(trim(city, ' ')) FROM drop_null_rows)

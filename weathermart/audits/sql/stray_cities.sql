-- The city spellings of the sales that the gazetteer lacks.
-- uses: distinct_sales
SELECT city_clean, count(*) AS transactions
FROM distinct_sales
WHERE city_clean NOT IN (SELECT lower(trim(city, ' ')) FROM city_gazetteer WHERE city IS NOT NULL)
GROUP BY city_clean

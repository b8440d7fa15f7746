-- Distinct complete retail rows with their derived fields.
-- uses: drop_null_rows
SELECT *,
       try_cast(ceil(price_gbp / nullif(price_unit_gbp, 0)) AS BIGINT) AS quantity,
       strftime(capture_date, '%a') AS day_name,
       (isodow(capture_date) >= 6)::INT AS is_weekend,
       lower(trim(city, ' ')) AS city_clean
FROM (SELECT DISTINCT * FROM drop_null_rows)

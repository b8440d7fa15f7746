-- Delivered retail rows with a value in every column, and their derived fields.
SELECT *,
       try_cast(ceil(price_gbp / nullif(price_unit_gbp, 0)) AS BIGINT) AS quantity,
       strftime(capture_date, '%a') AS day_name,
       (isodow(capture_date) >= 6)::INT AS is_weekend,
       lower(trim(city, ' ')) AS city_clean
FROM retail_deliveries
-- NaN is found as text: DuckDB would skip isnan, trusting Parquet statistics that leave NaN out.
WHERE COLUMNS(*) IS NOT NULL AND concat(price_gbp, price_unit_gbp) NOT LIKE '%nan%'

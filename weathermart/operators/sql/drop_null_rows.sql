-- Retail rows with a value in every column.
SELECT *
FROM retail_transactions
-- NaN is found as text: DuckDB would skip isnan, trusting Parquet statistics that leave NaN out.
WHERE COLUMNS(*) IS NOT NULL AND concat(price_gbp, price_unit_gbp) NOT LIKE '%nan%'

-- Every retail row once per delivery format.
SELECT 'parquet' AS detected_format, * FROM retail_transactions
UNION ALL
SELECT 'csv', * FROM retail_transactions

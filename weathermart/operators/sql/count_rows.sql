-- The number of raw retail rows.
SELECT count(*) AS row_count FROM retail_transactions

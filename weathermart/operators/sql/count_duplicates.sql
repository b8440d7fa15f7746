-- Raw retail rows minus distinct ones.
-- uses: dedup_rows
SELECT count(*) - (SELECT count(*) FROM dedup_rows) AS duplicate_rows FROM retail_transactions

-- One of each set of identical retail rows.
SELECT DISTINCT * FROM retail_transactions

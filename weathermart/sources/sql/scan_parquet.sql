-- What must come back from the retail file.
SELECT * FROM retail_transactions

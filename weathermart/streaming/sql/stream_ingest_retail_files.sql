-- Every landed retail row, once.
SELECT * FROM retail_deliveries

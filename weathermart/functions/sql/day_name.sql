-- The weekday of each retail row.
SELECT capture_date, strftime(capture_date, '%a') AS day_name FROM retail_transactions

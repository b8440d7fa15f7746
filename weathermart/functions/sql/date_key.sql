-- The date key of each retail row.
SELECT capture_date, strftime(capture_date, '%Y%m%d')::INT AS date_id FROM retail_transactions

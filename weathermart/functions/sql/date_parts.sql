-- The calendar fields of each retail row.
SELECT capture_date,
       year(capture_date)::INT AS year,
       month(capture_date)::INT AS month,
       day(capture_date)::INT AS day
FROM retail_transactions

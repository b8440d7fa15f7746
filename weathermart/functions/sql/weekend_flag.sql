-- Whether each retail row falls on a weekend.
SELECT capture_date, coalesce(isodow(capture_date) >= 6, false)::INT AS is_weekend
FROM retail_transactions

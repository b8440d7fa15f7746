-- The distinct product keys of the raw retail rows.
SELECT DISTINCT product_name, category_name, unit, price_unit_gbp FROM retail_transactions

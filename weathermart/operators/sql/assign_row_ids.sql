-- Distinct complete retail rows with their ids.
-- uses: clean_sales
SELECT * EXCLUDE (quantity, day_name, is_weekend, city_clean) FROM clean_sales

-- The silver sales without their ids.
-- uses: sales_weather
SELECT * EXCLUDE transc_id FROM sales_weather

-- The size of each dashboard table. The regression has a row wherever the correlation has one.
-- uses: rain_effect_by_category, temperature_sales_correlation, temperature_band_demand
-- uses: weekday_sales_profile, weather_sales_cube, top_products_by_weather, product_weather_lift
SELECT 'rain_effect_by_category' AS dataset, count(*) AS row_count FROM rain_effect_by_category
UNION ALL SELECT 'temperature_sales_correlation', count(*) FROM temperature_sales_correlation
UNION ALL SELECT 'category_weather_regression', count(*) FROM temperature_sales_correlation
UNION ALL SELECT 'temperature_band_demand', count(*) FROM temperature_band_demand
UNION ALL SELECT 'weekday_sales_profile', count(*) FROM weekday_sales_profile
UNION ALL SELECT 'weather_sales_cube', count(*) FROM weather_sales_cube
UNION ALL SELECT 'top_products_by_weather', count(*) FROM top_products_by_weather
UNION ALL SELECT 'product_weather_lift', count(*) FROM product_weather_lift

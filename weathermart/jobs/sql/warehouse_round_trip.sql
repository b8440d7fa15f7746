-- What the warehouse must give back: the silver sales with the position of their station.
-- uses: sales_weather, city_station_lookup
SELECT transc_id, capture_date AS full_date, day_name, is_weekend, product_name, category_name, unit,
       supermarket_name, station_id, city_clean, latitude, longitude, quantity, price_gbp,
       price_unit_gbp, avg_temp, max_temp, min_temp, precipitation, temp_category, rain_category
FROM sales_weather JOIN city_station_lookup USING (station_id, city_clean)

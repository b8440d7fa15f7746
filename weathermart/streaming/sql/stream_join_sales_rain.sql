-- Each complete delivered row with each rain reading of its city and day.
-- uses: complete_deliveries, city_rain_readings
SELECT file_name, line_no, city_clean, capture_date, price_gbp,
       station_id, precipitation, rain_category
FROM complete_deliveries JOIN city_rain_readings USING (city_clean, capture_date)

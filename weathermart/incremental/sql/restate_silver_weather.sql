-- The sales whose weather differs after a full rebuild from the merged observations.
-- uses: clean_sales, sales_weather, corrected_city_weather
SELECT s.transc_id,
       if(old.transc_id IS NULL, 'inserted', 'updated') AS change_type,
       s.capture_date,
       w.* EXCLUDE (city_clean, obs_day),
       old.temp_category AS old_temp_category,
       old.rain_category AS old_rain_category
FROM clean_sales AS s
JOIN corrected_city_weather AS w ON w.city_clean = s.city_clean AND w.obs_day = s.capture_date
LEFT JOIN sales_weather AS old ON old.transc_id = s.transc_id
WHERE (w.avg_temp, w.max_temp, w.min_temp, w.precipitation)
      IS DISTINCT FROM (old.avg_temp, old.max_temp, old.min_temp, old.precipitation)

-- The snapshot's and the delivered sales, with the corrected weather of the snapshot's stations.
-- uses: append_delivered_sales, corrected_city_weather
SELECT s.* EXCLUDE file_name, w.* EXCLUDE (city_clean, obs_day)
FROM append_delivered_sales AS s
JOIN corrected_city_weather AS w ON w.city_clean = s.city_clean AND w.obs_day = s.capture_date

-- Every clean sale with its station's latest weather from the last three days.
-- uses: clean_sales, city_station_lookup, daily_weather
SELECT transc_id, s.city_clean, capture_date, l.station_id, obs_day AS weather_day,
       avg_temp, max_temp, min_temp, precipitation, temp_category, rain_category
FROM clean_sales AS s
LEFT JOIN city_station_lookup AS l USING (city_clean)
LEFT JOIN daily_weather AS w
       ON w.station_id = l.station_id AND obs_day BETWEEN capture_date - 3 AND capture_date
QUALIFY row_number() OVER (PARTITION BY transc_id ORDER BY obs_day DESC) = 1

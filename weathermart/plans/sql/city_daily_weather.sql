-- The daily weather of each city's station.
-- uses: city_station_lookup, daily_weather
SELECT city_clean, obs_day, station_id,
       avg_temp, max_temp, min_temp, precipitation, temp_category, rain_category
FROM city_station_lookup JOIN daily_weather USING (station_id)
WHERE obs_day IS NOT NULL

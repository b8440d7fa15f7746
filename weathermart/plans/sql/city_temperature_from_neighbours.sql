-- Each city's daily temperature from its reporting neighbours.
-- uses: city_nearest_stations, daily_weather
SELECT city_clean,
       obs_day,
       count(*)::INT AS station_count,
       first(station_id ORDER BY station_rank) AS nearest_station_id,
       first(avg_temp ORDER BY station_rank) AS nearest_temp,
       sum(avg_temp / greatest(distance_km, 1) ** 2) / sum(1 / greatest(distance_km, 1) ** 2)
           AS weighted_temp
FROM city_nearest_stations JOIN daily_weather USING (station_id)
WHERE obs_day IS NOT NULL AND avg_temp IS NOT NULL
GROUP BY city_clean, obs_day

-- Each complete delivered row with its station and weather.
-- uses: complete_deliveries, city_station_lookup, daily_weather
SELECT file_name, line_no, city_clean, capture_date, price_gbp,
       CASE WHEN l.station_id IS NULL THEN 'no_station'
            WHEN w.station_id IS NULL THEN 'no_weather'
            ELSE 'matched' END AS outcome,
       l.station_id,
       w.* EXCLUDE (station_id, obs_day)
FROM complete_deliveries
LEFT JOIN city_station_lookup AS l USING (city_clean)
LEFT JOIN daily_weather AS w ON w.station_id = l.station_id AND w.obs_day = capture_date

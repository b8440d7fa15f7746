-- Each rain reading of a chosen station, with its city.
-- uses: city_station_lookup, dated_observations
SELECT city_clean, obs_day AS capture_date, station_id,
       obs_value / 10 AS precipitation,
       if(obs_value > 0, 'Rainy', 'Dry') AS rain_category
FROM city_station_lookup JOIN dated_observations USING (station_id)
WHERE element_code = 'PRCP' AND obs_value IS NOT NULL

-- The daily weather of each city's station, computed again from the merged observations.
-- uses: city_station_lookup, merge_weather_corrections
SELECT city_clean, w.*
FROM city_station_lookup AS l
JOIN (
    WITH weather_observations AS (SELECT * EXCLUDE origin FROM merge_weather_corrections)
    SELECT * FROM (${daily_weather})
) AS w ON w.station_id = l.station_id

-- The least distance from every city to every reporting station.
-- uses: station_town_distances
SELECT city_clean, station_id, min(distance_km) AS distance_km
FROM station_town_distances
WHERE station_id IN (SELECT station_id FROM weather_observations)
GROUP BY city_clean, station_id

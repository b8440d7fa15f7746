-- Each city's closest station among those that chose it.
-- uses: station_nearest_city
SELECT station_id, latitude, longitude, nearest_city, city_clean
FROM station_nearest_city
QUALIFY row_number() OVER (PARTITION BY city_clean ORDER BY distance_km, station_id) = 1

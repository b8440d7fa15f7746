-- The greedy matching, one closest free pair at a time.
-- uses: city_station_distances
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT * FROM city_station_distances
), taken (city_clean, station_id, distance_km, cities, stations) AS (
    SELECT NULL::VARCHAR, NULL::VARCHAR, NULL::DOUBLE, []::VARCHAR[], []::VARCHAR[]
    UNION ALL
    SELECT p.*, list_append(cities, p.city_clean), list_append(stations, p.station_id)
    FROM taken, pairs AS p
    WHERE NOT list_contains(cities, p.city_clean) AND NOT list_contains(stations, p.station_id)
    QUALIFY row_number() OVER (ORDER BY p.distance_km, p.city_clean, p.station_id) = 1
)
SELECT city_clean, station_id, distance_km FROM taken WHERE city_clean IS NOT NULL

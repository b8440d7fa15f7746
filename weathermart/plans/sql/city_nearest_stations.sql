-- Each city's five nearest reporting stations.
-- uses: city_station_distances, city_station_lookup
SELECT city_clean,
       row_number() OVER (PARTITION BY city_clean ORDER BY distance_km, d.station_id)::INT
           AS station_rank,
       d.station_id,
       distance_km,
       d.station_id IS NOT DISTINCT FROM chosen.station_id AS is_chosen
FROM city_station_distances AS d
LEFT JOIN city_station_lookup AS chosen USING (city_clean)
QUALIFY station_rank <= 5

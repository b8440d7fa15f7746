-- The readings of the chosen stations.
-- uses: city_station_lookup
SELECT o.*, city_clean FROM weather_observations AS o JOIN city_station_lookup USING (station_id)

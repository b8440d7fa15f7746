-- The observations with the delivered readings merged in.
-- uses: latest_readings
SELECT *, 'kept' AS origin
FROM weather_observations ANTI JOIN latest_readings USING (station_id, obs_date, element_code)
UNION ALL
SELECT *, 'updated'
FROM latest_readings SEMI JOIN weather_observations USING (station_id, obs_date, element_code)
UNION ALL
SELECT *, 'inserted'
FROM latest_readings ANTI JOIN weather_observations USING (station_id, obs_date, element_code)

-- Wind, humidity and snow per station and day.
-- uses: dated_observations
SELECT station_id,
       obs_day,
       avg(obs_value) FILTER (element_code = 'AWND') / 10 AS wind_speed,
       avg(obs_value) FILTER (element_code = 'RHAV') AS humidity,
       avg(obs_value) FILTER (element_code = 'SNOW') AS snowfall,
       avg(obs_value) FILTER (element_code = 'SNWD') AS snow_depth
FROM dated_observations
WHERE element_code IN ('AWND', 'RHAV', 'SNOW', 'SNWD')
  AND obs_value IS NOT NULL
  AND obs_day IS NOT NULL
GROUP BY station_id, obs_day

-- The mean raw value of the four core elements per station and day.
-- uses: dated_observations
SELECT station_id,
       obs_day,
       avg(obs_value::DOUBLE) FILTER (element_code = 'TAVG') AS avg_temp,
       avg(obs_value::DOUBLE) FILTER (element_code = 'TMAX') AS max_temp,
       avg(obs_value::DOUBLE) FILTER (element_code = 'TMIN') AS min_temp,
       avg(obs_value::DOUBLE) FILTER (element_code = 'PRCP') AS precipitation
FROM dated_observations
GROUP BY station_id, obs_day

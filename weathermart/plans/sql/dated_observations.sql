-- Readings with their calendar day, which is null for an impossible date.
SELECT *,
       CASE WHEN obs_date BETWEEN 10000101 AND 99991231
            THEN try_strptime(obs_date::VARCHAR, '%Y%m%d')::DATE END AS obs_day
FROM weather_observations

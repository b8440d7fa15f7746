-- Temperatures at least twelve degrees above, or below, those of both adjacent days.
-- uses: dated_observations
WITH levels AS (
    SELECT station_id, element_code, obs_day, avg(obs_value) AS level, count(q_flag) > 0 AS flagged
    FROM dated_observations
    WHERE element_code IN ('TAVG', 'TMAX', 'TMIN') AND obs_value IS NOT NULL
    GROUP BY station_id, element_code, obs_day
)
SELECT station_id, today.obs_day, element_code,
       today.level / 10 AS temperature,
       earlier.level / 10 AS day_before,
       later.level / 10 AS day_after,
       today.flagged
FROM levels AS today
JOIN levels AS earlier USING (station_id, element_code)
JOIN levels AS later USING (station_id, element_code)
WHERE earlier.obs_day = today.obs_day - 1
  AND later.obs_day = today.obs_day + 1
  AND (today.level - greatest(earlier.level, later.level) >= 120
       OR least(earlier.level, later.level) - today.level >= 120)

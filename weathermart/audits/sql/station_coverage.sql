-- How completely each listed or reporting station reports.
-- uses: dated_observations, parse_station_file
WITH listed_ids AS (
    SELECT station_id FROM parse_station_file WHERE station_id <> ''
), days AS (
    SELECT *, obs_day - lag(obs_day) OVER (PARTITION BY station_id ORDER BY obs_day) - 1 AS gap
    FROM (SELECT DISTINCT station_id, obs_day FROM dated_observations WHERE obs_value IS NOT NULL)
    WHERE obs_day IS NOT NULL
)
SELECT station_id,
       station_id IN (SELECT * FROM listed_ids) AS listed,
       count(obs_day) AS days_reported,
       min(obs_day) AS first_day,
       max(obs_day) AS last_day,
       CASE WHEN days_reported > 0 THEN coalesce(max(gap), 0)::INT END AS longest_gap,
       days_reported / (last_day - first_day + 1) AS coverage
FROM (SELECT * FROM listed_ids UNION SELECT station_id FROM weather_observations)
LEFT JOIN days USING (station_id)
GROUP BY station_id

-- The rules that each station-day breaks.
-- uses: dated_observations
WITH days AS (
    SELECT station_id,
           obs_date,
           count(*) AS readings,
           avg(obs_value) FILTER (element_code = 'TMIN') AS low,
           avg(obs_value) FILTER (element_code = 'TMAX') AS high,
           avg(obs_value) FILTER (element_code = 'TAVG') AS mean,
           low > high AS min_above_max,
           mean > high OR mean < low AS mean_outside_range,
           bool_or(element_code = 'PRCP' AND obs_value < 0) AS negative_precipitation,
           count(DISTINCT (element_code, obs_value)) > count(DISTINCT element_code)
               AS conflicting_values,
           bool_or(q_flag IS NOT NULL) AS quality_flagged,
           bool_or(obs_day IS NULL) AS invalid_date
    FROM dated_observations
    WHERE obs_value IS NOT NULL AND element_code IN ('TMAX', 'TMIN', 'TAVG', 'PRCP')
    GROUP BY station_id, obs_date
)
SELECT station_id, obs_date, rule_name, readings
FROM days
UNPIVOT (broken FOR rule_name IN (
    min_above_max, mean_outside_range, negative_precipitation, conflicting_values,
    quality_flagged, invalid_date
))
WHERE broken

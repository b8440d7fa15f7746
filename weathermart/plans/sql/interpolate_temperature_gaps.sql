-- Straight-line temperatures for gaps of one to seven days.
-- uses: daily_weather
WITH known AS (
    SELECT station_id, obs_day, avg_temp,
           lead(obs_day) OVER by_day - obs_day AS days,
           lead(avg_temp) OVER by_day AS next_temp
    FROM daily_weather
    WHERE obs_day IS NOT NULL AND avg_temp IS NOT NULL
    WINDOW by_day AS (PARTITION BY station_id ORDER BY obs_day)
)
SELECT station_id,
       obs_day + step::INT AS obs_day,
       (days - 1)::INT AS gap_days,
       (avg_temp * (days - step) + next_temp * step) / days AS avg_temp
FROM (SELECT *, unnest(range(1, days)) AS step FROM known WHERE days <= 8)

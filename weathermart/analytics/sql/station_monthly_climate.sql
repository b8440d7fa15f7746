-- Daily weather summarised by station and month.
-- uses: daily_weather
SELECT station_id,
       date_trunc('month', obs_day)::DATE AS month_start,
       count(*)::INT AS observed_days,
       count(avg_temp)::INT AS temp_days,
       avg(avg_temp) AS mean_temp,
       max(max_temp) AS highest_temp,
       min(min_temp) AS lowest_temp,
       sum(precipitation) AS total_precipitation,
       (count(*) FILTER (rain_category = 'Rainy'))::INT AS rainy_days,
       (count(*) FILTER (temp_category = 'Hot'))::INT AS hot_days,
       (count(*) FILTER (temp_category = 'Cold'))::INT AS cold_days
FROM daily_weather
WHERE obs_day IS NOT NULL
GROUP BY ALL

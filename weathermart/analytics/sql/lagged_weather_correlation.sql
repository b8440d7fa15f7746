-- The correlation of daily sales with the weather of zero to seven days before.
-- uses: distinct_sales, city_daily_weather
WITH counts AS (
    SELECT category_name, city_clean, capture_date, count(*) AS n FROM distinct_sales GROUP BY ALL
)
SELECT category_name,
       lag_days,
       count(*) AS pair_count,
       CASE WHEN count(DISTINCT n) > 1 AND count(DISTINCT avg_temp) > 1
            THEN corr(n, avg_temp) END AS temp_correlation,
       CASE WHEN count(DISTINCT n) > 1 AND count(DISTINCT precipitation) > 1
            THEN corr(n, precipitation) END AS rain_correlation
FROM (SELECT *, unnest(range(8))::INT AS lag_days FROM counts) AS c
JOIN city_daily_weather AS w ON w.city_clean = c.city_clean AND obs_day = capture_date - lag_days
WHERE avg_temp IS NOT NULL
GROUP BY category_name, lag_days

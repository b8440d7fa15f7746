-- Runs of consecutive days with one rain label, and their sales.
-- uses: city_daily_weather, distinct_sales
WITH marked AS (
    SELECT *,
           (lag(obs_day) OVER by_day + 1, lag(rain_category) OVER by_day)
               IS DISTINCT FROM (obs_day, rain_category) AS opens
    FROM city_daily_weather
    WINDOW by_day AS (PARTITION BY city_clean ORDER BY obs_day)
), spells AS (
    SELECT city_clean, min(obs_day) AS start_day, max(obs_day) AS end_day,
           count(*)::INT AS spell_days, rain_category, sum(precipitation) AS total_precipitation
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY city_clean ORDER BY obs_day) AS n FROM marked
    )
    GROUP BY city_clean, n, rain_category
)
SELECT p.*, count(price_gbp) AS transactions, coalesce(sum(price_gbp), 0) AS revenue
FROM spells AS p
LEFT JOIN distinct_sales AS s
       ON s.city_clean = p.city_clean AND capture_date BETWEEN start_day AND end_day
GROUP BY ALL

-- Daily revenue with seven-day totals of revenue and rain.
-- uses: city_daily_weather, distinct_sales
WITH daily AS (
    SELECT city_clean, capture_date AS day, sum(price_gbp) AS paid FROM distinct_sales GROUP BY ALL
), calendar AS (
    SELECT city_clean, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS sale_day
    FROM daily
    GROUP BY city_clean
)
SELECT city_clean,
       sale_day,
       coalesce(sum(paid) FILTER (day = sale_day), 0) AS revenue,
       coalesce(sum(paid), 0) AS revenue_7d,
       count(station_id)::INT AS weather_days_7d,
       sum(precipitation) AS precipitation_7d
FROM (SELECT *, sale_day - unnest(range(7))::INT AS day FROM calendar)
LEFT JOIN daily USING (city_clean, day)
LEFT JOIN (SELECT *, obs_day AS day FROM city_daily_weather) USING (city_clean, day)
GROUP BY city_clean, sale_day

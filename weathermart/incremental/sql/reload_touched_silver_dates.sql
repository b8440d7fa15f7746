-- Each silver date before and after the deliveries.
-- uses: append_delivered_sales, city_daily_weather
SELECT capture_date,
       count(*) - count(file_name) AS rows_before,
       count(*) AS rows_after,
       sum(price_gbp) AS revenue_after,
       count(file_name) > 0 AS rewritten
FROM append_delivered_sales AS s
JOIN city_daily_weather AS w ON w.city_clean = s.city_clean AND w.obs_day = s.capture_date
GROUP BY capture_date

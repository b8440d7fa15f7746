-- Sales by city and by the outcome of the weather match.
-- uses: distinct_sales, join_active_cities, city_station_lookup, city_daily_weather
SELECT s.city_clean,
       CASE WHEN s.city_clean NOT IN (SELECT city_clean FROM join_active_cities)
                THEN 'unknown_city'
            WHEN s.city_clean NOT IN (SELECT city_clean FROM city_station_lookup)
                THEN 'no_station'
            WHEN w.obs_day IS NULL THEN 'no_weather'
            ELSE 'matched' END AS outcome,
       count(*) AS transactions,
       sum(price_gbp) AS revenue,
       count(DISTINCT capture_date) AS sale_days
FROM distinct_sales AS s
LEFT JOIN city_daily_weather AS w ON w.city_clean = s.city_clean AND w.obs_day = s.capture_date
GROUP BY 1, 2

-- Each category's revenue per city-day, by weekday and rain.
-- uses: sales_weather
WITH days AS (
    SELECT day_name, rain_category, count(DISTINCT (city_clean, capture_date)) AS city_days
    FROM sales_weather
    GROUP BY ALL
)
SELECT category_name, day_name, rain_category, is_weekend,
       count(*) AS transactions,
       sum(price_gbp) AS revenue,
       city_days,
       revenue / city_days AS revenue_per_day
FROM sales_weather JOIN days USING (day_name, rain_category)
GROUP BY category_name, day_name, rain_category, is_weekend, city_days

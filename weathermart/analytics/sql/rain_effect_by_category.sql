-- Each category's footfall on rainy and dry days.
-- uses: sales_weather
SELECT category_name,
       rain_category,
       count(*) AS transactions,
       sum(price_gbp) AS revenue,
       count(DISTINCT (station_id, capture_date)) AS station_days,
       transactions / station_days AS transactions_per_day
FROM sales_weather
GROUP BY category_name, rain_category

-- Totals for all sixteen subsets of four columns.
-- uses: sales_weather
SELECT supermarket_name, category_name, temp_category, rain_category,
       count(*) AS transactions,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       sum(price_gbp) AS revenue,
       count(DISTINCT (city_clean, capture_date)) AS city_days
FROM sales_weather
GROUP BY CUBE (supermarket_name, category_name, temp_category, rain_category)
HAVING transactions > 0

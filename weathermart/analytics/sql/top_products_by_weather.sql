-- The five most bought products per city and kind of weather.
-- uses: sales_weather
SELECT city_clean, temp_category, rain_category,
       row_number() OVER (
           PARTITION BY city_clean, temp_category, rain_category
           ORDER BY count(*) DESC, product_name
       )::INT AS product_rank,
       product_name,
       count(*) AS transactions,
       sum(price_gbp) AS revenue
FROM sales_weather
GROUP BY city_clean, temp_category, rain_category, product_name
QUALIFY product_rank <= 5

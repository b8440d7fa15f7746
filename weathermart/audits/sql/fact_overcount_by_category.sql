-- Each category's totals in silver, and in the fact that repeats a sale per product variant.
-- uses: sales_weather, fact_sales_by_name_and_category, dim_product
SELECT *
FROM (
    SELECT category_name, count(*) AS transactions, sum(price_gbp) AS revenue
    FROM sales_weather
    GROUP BY category_name
)
JOIN (
    SELECT category_name, count(*) AS repeated_transactions, sum(price_gbp) AS repeated_revenue
    FROM fact_sales_by_name_and_category JOIN dim_product USING (product_id)
    GROUP BY category_name
) USING (category_name)

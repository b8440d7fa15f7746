-- Unit prices over five times above or below their product's median.
-- uses: distinct_sales
WITH medians AS (
    SELECT product_name,
           unit,
           list(price_unit_gbp ORDER BY price_unit_gbp) AS prices,
           (prices[(count(*) + 1) // 2] + prices[count(*) // 2 + 1]) / 2 AS median_price
    FROM distinct_sales
    GROUP BY product_name, unit
    HAVING count(*) >= 5
)
SELECT product_name, unit, price_unit_gbp, median_price,
       if(price_unit_gbp > 5 * median_price, 'high', 'low') AS direction,
       count(*) AS transactions,
       min(capture_date) AS first_day
FROM distinct_sales JOIN medians USING (product_name, unit)
WHERE price_unit_gbp > 5 * median_price OR 5 * price_unit_gbp < median_price
GROUP BY ALL

-- Pairs of supermarkets on the items that both sell in a month.
-- uses: distinct_sales
WITH offers AS (
    SELECT date_trunc('month', capture_date)::DATE AS month_start,
           supermarket_name, product_name, unit, min(price_unit_gbp) AS price
    FROM distinct_sales
    WHERE price_unit_gbp > 0 AND isfinite(price_unit_gbp)
    GROUP BY ALL
)
SELECT month_start,
       a.supermarket_name AS supermarket_a,
       b.supermarket_name AS supermarket_b,
       count(*) AS shared_items,
       count(*) FILTER (a.price < b.price) AS a_cheaper,
       count(*) FILTER (b.price < a.price) AS b_cheaper,
       exp(avg(ln(a.price) - ln(b.price))) AS price_ratio
FROM offers AS a JOIN offers AS b USING (month_start, product_name, unit)
WHERE a.supermarket_name < b.supermarket_name
GROUP BY ALL

-- A chained monthly price index per category.
-- uses: distinct_sales
WITH prices AS (
    SELECT category_name, supermarket_name, product_name, unit,
           date_trunc('month', capture_date)::DATE AS month_start,
           avg(price_unit_gbp) AS price
    FROM distinct_sales
    WHERE price_unit_gbp > 0 AND isfinite(price_unit_gbp)
    GROUP BY ALL
), months AS (
    SELECT category_name,
           month_start,
           count(prior.price) AS matched_listings,
           exp(avg(ln(p.price) - ln(prior.price))) AS monthly_ratio
    FROM prices AS p
    LEFT JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM prices)
        AS prior USING (category_name, supermarket_name, product_name, unit, month_start)
    GROUP BY ALL
)
SELECT *,
       100 * product(coalesce(monthly_ratio, 1))
           OVER (PARTITION BY category_name ORDER BY month_start) AS price_index
FROM months

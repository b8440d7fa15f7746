-- Published quantities against those of whole pence.
-- uses: distinct_sales
WITH priced AS (
    SELECT category_name,
           quantity,
           round(price_gbp::VARCHAR::DECIMAL(32, 20) * 100)::BIGINT AS pence,
           round(price_unit_gbp::VARCHAR::DECIMAL(32, 20) * 100)::BIGINT AS unit_pence,
           (pence + unit_pence - 1) // unit_pence AS exact
    FROM distinct_sales
    WHERE price_gbp BETWEEN 0.01e0 AND 1e9 AND price_unit_gbp BETWEEN 0.01e0 AND 1e9
)
SELECT category_name,
       count(*) AS transactions,
       count(*) FILTER (quantity <> exact) AS differing,
       sum(quantity)::BIGINT AS published_units,
       sum(exact)::BIGINT AS exact_units
FROM priced
GROUP BY category_name

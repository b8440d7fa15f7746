-- Each listing's unit prices as dated versions.
-- uses: distinct_sales
WITH changes AS (
    SELECT supermarket_name, product_name, unit, capture_date, min(price_unit_gbp) AS price
    FROM distinct_sales
    WHERE price_unit_gbp > 0
    GROUP BY supermarket_name, product_name, unit, capture_date
    QUALIFY price IS DISTINCT FROM lag(price) OVER (
        PARTITION BY supermarket_name, product_name, unit ORDER BY capture_date
    )
)
SELECT supermarket_name, product_name, unit,
       row_number() OVER in_time::INT AS version_no,
       price AS price_unit_gbp,
       capture_date AS valid_from,
       lead(capture_date) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY supermarket_name, product_name, unit ORDER BY capture_date)

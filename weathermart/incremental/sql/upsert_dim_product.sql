-- The product dimension, followed by the delivered products that it lacks.
-- uses: dim_product, complete_deliveries
SELECT *, false AS is_new FROM dim_product
UNION ALL
SELECT *,
       'prod_' || (100 + (SELECT count(*) FROM dim_product) + row_number() OVER (
           ORDER BY product_name, category_name, unit, price_unit_gbp
       )),
       true
FROM (
    SELECT product_name, category_name, unit, price_unit_gbp FROM complete_deliveries
    EXCEPT
    SELECT * EXCLUDE product_id FROM dim_product
)

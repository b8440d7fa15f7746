-- Keys for the products of all complete retail rows.
-- uses: drop_null_rows
SELECT *,
       'prod_' || (100 + row_number() OVER (
           ORDER BY product_name, category_name, unit, price_unit_gbp
       )) AS product_id
FROM (SELECT DISTINCT product_name, category_name, unit, price_unit_gbp FROM drop_null_rows)

-- Each fact row once per variant of its product.
-- uses: fact_sales, dim_product
SELECT f.* REPLACE (variant.product_id AS product_id)
FROM fact_sales AS f
JOIN dim_product AS own ON own.product_id = f.product_id
JOIN dim_product AS variant
  ON variant.product_name = own.product_name AND variant.category_name = own.category_name

-- Each sale's product key.
-- uses: fact_sales
SELECT transc_id, product_id FROM fact_sales

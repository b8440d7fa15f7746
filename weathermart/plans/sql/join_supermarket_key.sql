-- Each sale's supermarket key.
-- uses: fact_sales
SELECT transc_id, supermarket_id FROM fact_sales

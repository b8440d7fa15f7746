-- The fact that the gold job must publish.
-- uses: fact_sales
SELECT * FROM fact_sales

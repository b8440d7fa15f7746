-- Each sale's date key.
-- uses: fact_sales
SELECT transc_id, date_id FROM fact_sales

-- Each sale's station key.
-- uses: fact_sales
SELECT transc_id, station_id FROM fact_sales

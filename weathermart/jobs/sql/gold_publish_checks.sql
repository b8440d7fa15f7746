-- The ten checks of the star schema.
-- uses: sales_weather, dim_date, dim_product, dim_supermarket, dim_station, fact_sales
WITH checks (check_name, blocking, violations) AS (
    SELECT 'duplicate_transaction', true, count(*) - count(DISTINCT transc_id) FROM fact_sales
    UNION ALL
    SELECT 'row_count_mismatch', true, abs(count(*) - (SELECT count(*) FROM sales_weather))
    FROM fact_sales
    UNION ALL
    SELECT 'orphan_key', true, count(*)
    FROM fact_sales
    WHERE date_id NOT IN (SELECT date_id FROM dim_date)
       OR product_id NOT IN (SELECT product_id FROM dim_product)
       OR supermarket_id NOT IN (SELECT supermarket_id FROM dim_supermarket)
       OR station_id NOT IN (SELECT station_id FROM dim_station)
    UNION ALL
    SELECT 'duplicate_dimension_key', true,
           (SELECT count(*) - count(DISTINCT date_id) FROM dim_date)
           + (SELECT count(*) - count(DISTINCT product_id) FROM dim_product)
           + (SELECT count(*) - count(DISTINCT supermarket_id) FROM dim_supermarket)
           + (SELECT count(*) - count(DISTINCT station_id) FROM dim_station)
    UNION ALL
    SELECT 'null_quantity', false, count(*) FROM fact_sales WHERE quantity IS NULL
    UNION ALL
    SELECT 'null_avg_temp', false, count(*) FROM fact_sales WHERE avg_temp IS NULL
    UNION ALL
    SELECT 'nonpositive_price', false, count(*)
    FROM fact_sales
    WHERE price_gbp <= 0 OR price_unit_gbp <= 0
    UNION ALL
    SELECT 'min_above_max', false, count(*) FROM fact_sales WHERE min_temp > max_temp
    UNION ALL
    SELECT 'unused_station', false, count(*)
    FROM dim_station ANTI JOIN fact_sales USING (station_id)
    UNION ALL
    SELECT 'ambiguous_product', false, count(*)
    FROM (SELECT 1 FROM dim_product GROUP BY product_name, category_name HAVING count(*) > 1)
)
SELECT *, violations = 0 AS passed FROM checks

-- The size of each warehouse table.
-- uses: dim_date, dim_product, dim_supermarket, dim_station, fact_sales
SELECT 'fact_sales' AS dataset, 'gold' AS layer, count(*) AS row_count,
       coalesce(sum(price_gbp), 0) AS revenue
FROM fact_sales
UNION ALL SELECT 'dim_date', 'gold', count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_product', 'gold', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_supermarket', 'gold', count(*), NULL FROM dim_supermarket
UNION ALL SELECT 'dim_station', 'gold', count(*), NULL FROM dim_station

-- Every member of the five warehouse tables, with its natural key and its id as text.
-- uses: sales_weather, dim_product, dim_supermarket, dim_station, dim_date
SELECT 'fact_sales' AS table_name, transc_id AS id,
       [supermarket_name, product_name, category_name, unit, (price_gbp + 0e0)::VARCHAR,
        (price_unit_gbp + 0e0)::VARCHAR, capture_date::VARCHAR, city] AS member
FROM sales_weather
UNION ALL
SELECT 'dim_product', product_id,
       [product_name, category_name, unit, (price_unit_gbp + 0e0)::VARCHAR]
FROM dim_product
UNION ALL
SELECT 'dim_supermarket', supermarket_id, [supermarket_name] FROM dim_supermarket
UNION ALL
SELECT 'dim_station', station_id, [city_clean] FROM dim_station
UNION ALL
SELECT 'dim_date', date_id::VARCHAR, [full_date::VARCHAR] FROM dim_date

-- The size of each silver dataset and warehouse table.
-- uses: sink_tables, sales_weather, city_station_lookup
SELECT * FROM sink_tables
UNION ALL
SELECT 'silver_sales_weather', 'silver', count(*), coalesce(sum(price_gbp), 0) FROM sales_weather
UNION ALL
SELECT 'silver_city_station', 'silver', count(*), NULL FROM city_station_lookup

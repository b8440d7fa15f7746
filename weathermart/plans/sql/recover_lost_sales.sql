-- The sales without weather, each with its closest town name and that town's best measurements.
-- uses: clean_sales, sales_weather, join_active_cities, stray_city_distances
-- uses: city_station_lookup, city_station_distances, daily_weather, scale_tenths
WITH towns AS (
    SELECT DISTINCT city_clean, city_clean AS town, 0 AS edit_distance FROM join_active_cities
    UNION ALL
    SELECT city_clean, name, edits
    FROM stray_city_distances
    WHERE edits <= 2 AND name IN (SELECT city_clean FROM join_active_cities)
    QUALIFY row_number() OVER (PARTITION BY city_clean ORDER BY edits, name) = 1
), ranked AS (
    SELECT city_clean AS town, 0 AS station_rank, station_id FROM city_station_lookup
    UNION ALL
    SELECT city_clean,
           row_number() OVER (PARTITION BY city_clean ORDER BY distance_km, station_id)::INT,
           station_id
    FROM city_station_distances
), temperatures AS (
    SELECT town, obs_day AS capture_date, station_rank AS temp_station_rank,
           station_id AS temp_station_id, avg_temp, max_temp, min_temp, temp_category
    FROM ranked JOIN daily_weather USING (station_id)
    WHERE avg_temp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY town, obs_day ORDER BY station_rank) = 1
), rain AS (
    SELECT town, obs_day AS capture_date, station_rank AS rain_station_rank,
           station_id AS rain_station_id, precipitation,
           if(precipitation > 0, 'Rainy', 'Dry') AS rain_category
    FROM ranked JOIN scale_tenths USING (station_id)
    WHERE precipitation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY town, obs_day ORDER BY station_rank) = 1
)
SELECT *
FROM (
    SELECT transc_id, city_clean, capture_date
    FROM clean_sales ANTI JOIN sales_weather USING (transc_id)
)
LEFT JOIN towns USING (city_clean)
LEFT JOIN temperatures USING (town, capture_date)
LEFT JOIN rain USING (town, capture_date)

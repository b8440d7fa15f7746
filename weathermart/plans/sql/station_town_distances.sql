-- The distance from every eligible station to every town with sales, by brute force.
-- uses: filter_bbox, join_active_cities
SELECT station_id, latitude, longitude, city, city_clean, lat, lng,
       2 * 6371e0 * asin(sqrt(least(1,
           pow(sin((radians(lat) - radians(latitude::DOUBLE)) / 2), 2)
           + cos(radians(latitude::DOUBLE)) * cos(radians(lat))
             * pow(sin((radians(lng) - radians(longitude::DOUBLE)) / 2), 2)
       ))) AS distance_km
FROM (SELECT * FROM filter_bbox WHERE starts_with(station_id, 'UK')),
     (SELECT * FROM join_active_cities WHERE NOT regexp_matches(lat || ' ' || lng, 'nan|inf'))

-- Each station's distance from Greenwich.
-- uses: parse_station_file
SELECT station_id,
       2 * 6371e0 * asin(sqrt(
           pow(sin(radians(latitude::DOUBLE - 51.4769e0) / 2), 2)
           + cos(radians(latitude::DOUBLE)) * cos(radians(51.4769e0))
             * pow(sin(radians(longitude::DOUBLE + 0.0005e0) / 2), 2)
       )) AS distance_km
FROM parse_station_file

-- Station lines inside the UK box.
-- uses: parse_station_file
SELECT *
FROM parse_station_file
WHERE latitude::DOUBLE BETWEEN 49.8e0 AND 61.1e0 AND longitude::DOUBLE BETWEEN -8.7e0 AND 2.0e0

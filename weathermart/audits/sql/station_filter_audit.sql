-- Station lines by prefix and by the filter that removes them.
-- uses: parse_station_file
SELECT left(station_id, 2) AS id_prefix,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
            WHEN latitude::DOUBLE NOT BETWEEN 49.8e0 AND 61.1e0
                 OR longitude::DOUBLE NOT BETWEEN -8.7e0 AND 2.0e0 THEN 'outside_box'
            WHEN id_prefix <> 'UK' THEN 'foreign_in_box'
            ELSE 'kept' END AS verdict,
       count(*) AS line_count,
       count(DISTINCT station_id) AS station_count
FROM parse_station_file
GROUP BY ALL

-- The last usable line delivered for each reading.
-- uses: parse_weather_csv
SELECT p.* EXCLUDE (file_name, line_no, status)
FROM parse_weather_csv AS p JOIN weather_delivery_lines USING (file_name, line_no)
WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_date, element_code
    ORDER BY landed_at DESC, file_name DESC, line_no DESC
) = 1

-- Station lines with a UK id.
-- uses: parse_station_file
SELECT * FROM parse_station_file WHERE starts_with(station_id, 'UK')

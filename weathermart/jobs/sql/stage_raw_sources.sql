-- The rows, columns and null cells of each source.
WITH counted (source, row_count, filled) AS (
    SELECT 'retail_transactions', count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM retail_transactions
    UNION ALL
    SELECT 'weather_observations', count(*), list_value(UNPACK(count(COLUMNS(*))))
    FROM weather_observations
    UNION ALL
    SELECT 'station_lines', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM station_lines
    UNION ALL
    SELECT 'city_gazetteer', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM city_gazetteer
)
SELECT source,
       row_count,
       len(filled)::INT AS column_count,
       (row_count * column_count - list_sum(filled))::BIGINT AS null_cells
FROM counted

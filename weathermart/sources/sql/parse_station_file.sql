-- The six fields of every line of the station list.
WITH fields AS (
    SELECT trim(substr(raw_line, 1, 11), ' ') AS station_id,
           try_cast(substr(raw_line, 13, 8) AS FLOAT) AS latitude,
           try_cast(substr(raw_line, 22, 9) AS FLOAT) AS longitude,
           try_cast(substr(raw_line, 32, 6) AS FLOAT) AS elevation,
           trim(substr(raw_line, 39, 2), ' ') AS state,
           trim(substr(raw_line, 42, 30), ' ') AS name
    FROM station_lines
)
SELECT * REPLACE (
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
    CASE WHEN isfinite(elevation) THEN elevation END AS elevation
)
FROM fields

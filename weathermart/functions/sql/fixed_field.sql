-- The id and the elevation of each station line.
SELECT raw_line,
       trim(substr(raw_line, 1, 11), ' ') AS station_id,
       CASE WHEN isfinite(height) THEN height END AS elevation
FROM (SELECT *, try_cast(substr(raw_line, 32, 6) AS FLOAT) AS height FROM station_lines)

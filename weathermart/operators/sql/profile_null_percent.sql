-- The nulls in each weather column, also as a percentage.
SELECT column_name,
       row_count,
       row_count - filled AS null_count,
       round((null_count / nullif(row_count, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS null_percent
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM weather_observations)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))

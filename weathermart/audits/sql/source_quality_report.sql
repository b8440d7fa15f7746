-- Nulls and duplicate rows of the five profiled datasets.
-- uses: parse_station_file, drop_null_rows
WITH weather_clean AS (
    SELECT * EXCLUDE (m_flag, q_flag, obs_time) FROM weather_observations
), counted AS (
    SELECT 'weather_raw' AS dataset, count(*) AS n, count(DISTINCT t) AS kinds, count(COLUMNS(*))
    FROM weather_observations AS t
    UNION ALL BY NAME
    SELECT 'weather_clean' AS dataset, count(*) AS n, count(DISTINCT t) AS kinds, count(COLUMNS(*))
    FROM weather_clean AS t
    UNION ALL BY NAME
    SELECT 'stations_raw' AS dataset, count(*) AS n, count(DISTINCT t) AS kinds, count(COLUMNS(*))
    FROM parse_station_file AS t
    UNION ALL BY NAME
    SELECT 'retail_raw' AS dataset, count(*) AS n, count(DISTINCT t) AS kinds, count(COLUMNS(*))
    FROM retail_transactions AS t
    UNION ALL BY NAME
    SELECT 'retail_clean' AS dataset, count(*) AS n, count(DISTINCT t) AS kinds, count(COLUMNS(*))
    FROM (SELECT DISTINCT * FROM drop_null_rows) AS t
)
SELECT dataset,
       column_name,
       n AS row_count,
       n - filled AS null_count,
       round((null_count / nullif(n, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS null_percent,
       n - kinds AS duplicate_rows
FROM counted UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (dataset, n, kinds))))

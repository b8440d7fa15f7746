-- Each station-day's reported measures in degrees and millimetres.
-- uses: pivot_elements
SELECT station_id,
       obs_day,
       avg_temp / 10 AS avg_temp,
       max_temp / 10 AS max_temp,
       min_temp / 10 AS min_temp,
       precipitation / 10 AS precipitation
FROM pivot_elements

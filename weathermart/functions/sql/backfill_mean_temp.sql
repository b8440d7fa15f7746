-- Each station-day's mean temperature, as reported and filled.
-- uses: scale_tenths
SELECT station_id,
       obs_day,
       avg_temp,
       coalesce(avg_temp, round(((max_temp + min_temp) / 2)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE)
           AS filled
FROM scale_tenths

-- Each station-day's precipitation, as reported and filled.
-- uses: scale_tenths
SELECT station_id, obs_day, precipitation, coalesce(precipitation, 0) AS filled FROM scale_tenths

-- Each station-day's rain label.
-- uses: scale_tenths
SELECT station_id, obs_day, precipitation, if(precipitation > 0, 'Rainy', 'Dry') AS rain_category
FROM scale_tenths

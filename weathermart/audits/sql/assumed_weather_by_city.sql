-- Each city's silver sales, and those whose label rests on no reading.
-- uses: sales_weather, scale_tenths
SELECT city_clean,
       s.station_id,
       count(*) AS transactions,
       count(*) FILTER (reported.precipitation IS NULL) AS assumed_dry,
       count(*) FILTER (s.avg_temp IS NULL) AS assumed_mild
FROM sales_weather AS s
JOIN scale_tenths AS reported ON reported.station_id = s.station_id AND obs_day = capture_date
GROUP BY city_clean, s.station_id

-- The silver sales: clean sales with the weather of their city and day.
-- uses: clean_sales, city_daily_weather
SELECT s.*, w.* EXCLUDE (city_clean, obs_day)
FROM clean_sales AS s
JOIN city_daily_weather AS w ON w.city_clean = s.city_clean AND w.obs_day = s.capture_date

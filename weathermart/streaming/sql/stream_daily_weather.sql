-- The daily weather of the latest delivered readings alone.
-- uses: latest_readings
WITH weather_observations AS (SELECT * FROM latest_readings)
SELECT * FROM (${daily_weather})

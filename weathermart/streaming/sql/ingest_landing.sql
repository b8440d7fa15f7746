-- Every landed reading, once.
SELECT * FROM weather_observations

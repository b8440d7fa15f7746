-- What must come back from the weather CSV.
SELECT * FROM weather_observations

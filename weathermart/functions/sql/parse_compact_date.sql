-- Each reading's date number and its day.
-- uses: dated_observations
SELECT station_id, obs_date, obs_day FROM dated_observations

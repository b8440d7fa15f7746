-- The first twenty weather readings.
SELECT row_number() OVER (
           ORDER BY station_id, obs_date, element_code, obs_value, m_flag, q_flag, s_flag, obs_time
       )::INT AS row_no,
       *
FROM weather_observations
QUALIFY row_no <= 20

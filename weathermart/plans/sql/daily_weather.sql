-- One labelled row per station and day. Going through text rounds the number as it is written.
-- uses: scale_tenths
WITH filled AS (
    SELECT * REPLACE (
        coalesce(
            avg_temp, round(((max_temp + min_temp) / 2)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
        ) AS avg_temp,
        coalesce(precipitation, 0) AS precipitation
    )
    FROM scale_tenths
)
SELECT *,
       CASE WHEN avg_temp >= 20 THEN 'Hot' WHEN avg_temp <= 10 THEN 'Cold' ELSE 'Mild' END
           AS temp_category,
       CASE WHEN precipitation > 0 THEN 'Rainy' ELSE 'Dry' END AS rain_category
FROM filled

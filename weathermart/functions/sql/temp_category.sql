-- Each station-day's temperature label.
-- uses: backfill_mean_temp
SELECT *,
       CASE WHEN filled >= 20 THEN 'Hot' WHEN filled <= 10 THEN 'Cold' ELSE 'Mild' END
           AS temp_category
FROM backfill_mean_temp

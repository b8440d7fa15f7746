-- The correlation of daily revenue with temperature.
-- uses: sales_weather
WITH points AS (
    SELECT category_name, avg_temp, sum(price_gbp) AS revenue
    FROM sales_weather
    WHERE avg_temp IS NOT NULL
    GROUP BY category_name, station_id, capture_date, avg_temp
)
SELECT category_name,
       count(*) AS station_days,
       CASE WHEN count(DISTINCT avg_temp) > 1 AND max(revenue) - min(revenue) > 1e-9
            THEN corr(avg_temp, revenue) END AS correlation
FROM points
GROUP BY category_name

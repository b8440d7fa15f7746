-- Every category in every two-degree band.
-- uses: sales_weather
WITH banded AS (
    SELECT *, (floor(avg_temp / 2) * 2)::INT AS band_start
    FROM sales_weather
    WHERE avg_temp IS NOT NULL
), bands AS (
    SELECT band_start, count(DISTINCT (city_clean, capture_date)) AS city_days, count(*) AS sales
    FROM banded
    GROUP BY band_start
)
SELECT category_name, band_start, city_days,
       count(transc_id) AS transactions,
       coalesce(sum(price_gbp), 0) AS revenue,
       transactions / city_days AS transactions_per_day,
       transactions / sales AS band_share
FROM (SELECT * FROM bands, (SELECT DISTINCT category_name FROM banded))
LEFT JOIN banded USING (category_name, band_start)
GROUP BY category_name, band_start, city_days, sales

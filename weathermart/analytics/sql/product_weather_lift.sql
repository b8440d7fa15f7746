-- Each frequent product's sales under each label, against those expected.
-- uses: sales_weather
WITH sales AS (
    SELECT * FROM sales_weather WHERE avg_temp IS NOT NULL
), labelled AS (
    SELECT transc_id, product_name, unnest([temp_category, rain_category]) AS weather_label
    FROM sales
), shares AS (
    SELECT weather_label, count(*) / (SELECT count(*) FROM sales) AS share
    FROM labelled
    GROUP BY weather_label
), products AS (
    SELECT product_name, count(*) AS sold FROM sales GROUP BY product_name HAVING sold >= 30
)
SELECT product_name,
       weather_label,
       count(transc_id) AS transactions,
       sold * share AS expected,
       transactions / expected AS lift
FROM (SELECT * FROM products, shares) LEFT JOIN labelled USING (product_name, weather_label)
GROUP BY product_name, weather_label, sold, share

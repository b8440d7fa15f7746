-- Each listing's current price and price range.
-- uses: complete_deliveries
SELECT supermarket_name,
       product_name,
       unit,
       last(price_unit_gbp ORDER BY capture_date, landed_at, file_name, line_no) AS current_price,
       max(capture_date) AS price_day,
       min(price_unit_gbp) AS lowest_price,
       max(price_unit_gbp) AS highest_price,
       count(*) AS rows_seen
FROM complete_deliveries
WHERE price_unit_gbp > 0
GROUP BY ALL

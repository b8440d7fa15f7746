-- Totals per city and day over the rows that landed within a week.
-- uses: complete_deliveries
SELECT city_clean,
       capture_date,
       count(*) FILTER (NOT late) AS transactions,
       coalesce(sum(price_gbp) FILTER (NOT late), 0) AS revenue,
       count(*) FILTER (late) AS late_rows
FROM (SELECT *, landed_at::DATE - capture_date > 7 AS late FROM complete_deliveries)
GROUP BY city_clean, capture_date

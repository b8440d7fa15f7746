-- Each supermarket's share and rank per city and month.
-- uses: distinct_sales
SELECT city_clean,
       date_trunc('month', capture_date)::DATE AS month_start,
       supermarket_name,
       count(*) AS transactions,
       sum(price_gbp) AS revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY city_clean, month_start), 0)
           AS revenue_share,
       rank() OVER (PARTITION BY city_clean, month_start ORDER BY transactions DESC)::INT
           AS footfall_rank
FROM distinct_sales
GROUP BY city_clean, month_start, supermarket_name

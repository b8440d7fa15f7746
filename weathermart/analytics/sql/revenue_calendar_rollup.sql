-- Revenue by day, month and year, beside that of the period before.
-- uses: sales_weather
WITH periods AS (
    SELECT supermarket_name,
           grain,
           date_trunc(grain, capture_date)::DATE AS period_start,
           count(*) AS transactions,
           sum(price_gbp) AS revenue
    FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM sales_weather)
    GROUP BY ALL
)
SELECT p.*, prior.revenue AS previous_revenue, p.revenue / nullif(prior.revenue, 0) AS revenue_ratio
FROM periods AS p
LEFT JOIN periods AS prior
       ON prior.supermarket_name = p.supermarket_name
      AND prior.grain = p.grain
      AND prior.period_start = date_trunc(p.grain, p.period_start - 1)

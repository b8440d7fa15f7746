-- Every combination of a city and a date whose score is beyond four.
-- uses: distinct_sales
WITH grid AS (
    SELECT city_clean,
           capture_date,
           c.n::DOUBLE * d.n / (SELECT count(*) FROM distinct_sales) AS expected
    FROM (SELECT city_clean, count(*) AS n FROM distinct_sales GROUP BY ALL) AS c,
         (SELECT capture_date, count(*) AS n FROM distinct_sales GROUP BY ALL) AS d
)
SELECT city_clean,
       capture_date,
       count(price_gbp) AS transactions,
       expected,
       (transactions - expected) / sqrt(expected) AS score
FROM grid LEFT JOIN distinct_sales USING (city_clean, capture_date)
GROUP BY city_clean, capture_date, expected
HAVING abs(score) > 4

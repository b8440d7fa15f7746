-- The retail rows that cleaning removes.
-- uses: drop_null_rows
SELECT *, 'duplicate' AS reason, count(*) - 1 AS removed_rows
FROM drop_null_rows
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT *, 'missing_value', count(*)
FROM (SELECT * FROM retail_transactions EXCEPT ALL SELECT * FROM drop_null_rows)
GROUP BY ALL

-- Which weather columns are over nine tenths null.
-- uses: profile_null_percent
SELECT column_name,
       null_count,
       null_count / nullif(row_count, 0) AS null_share,
       10 * null_count > 9 * row_count AS dropped
FROM profile_null_percent

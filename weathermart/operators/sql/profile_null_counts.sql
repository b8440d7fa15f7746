-- The nulls in each retail column.
SELECT column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM retail_transactions)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))

-- What must come back from a dataset of the complete retail rows.
-- uses: drop_null_rows
SELECT * FROM drop_null_rows

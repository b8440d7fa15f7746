-- The clean sales, followed by the new deliveries in order of arrival.
-- uses: clean_sales, new_deliveries
SELECT *, NULL::VARCHAR AS file_name FROM clean_sales
UNION ALL
SELECT * EXCLUDE (file_name, line_no, landed_at),
       'transc_' || (100 + (SELECT count(*) FROM clean_sales)
                         + row_number() OVER (ORDER BY landed_at, file_name, line_no)),
       file_name
FROM new_deliveries

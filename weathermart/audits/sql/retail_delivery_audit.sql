-- The classes of each landed file's rows.
-- uses: complete_deliveries, new_deliveries
SELECT d.file_name,
       count(*) AS total_rows,
       count(*) - count(c.line_no) AS incomplete_rows,
       count(c.line_no) - count(n.line_no) AS known_rows,
       count(n.line_no) AS new_rows,
       count(*) FILTER (n.landed_at::DATE - n.capture_date > 1) AS late_rows,
       max(n.landed_at::DATE - n.capture_date)::INT AS max_delay_days
FROM retail_deliveries AS d
LEFT JOIN complete_deliveries AS c ON (c.file_name, c.line_no) = (d.file_name, d.line_no)
LEFT JOIN new_deliveries AS n ON (n.file_name, n.line_no) = (d.file_name, d.line_no)
GROUP BY d.file_name

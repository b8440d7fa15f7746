-- The landing day of each delivered row.
SELECT file_name, line_no, landed_at::DATE AS landing_day FROM retail_deliveries

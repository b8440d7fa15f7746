-- Each delivered row's line number as a key.
SELECT file_name, line_no, 'line_' || line_no AS line_id FROM retail_deliveries

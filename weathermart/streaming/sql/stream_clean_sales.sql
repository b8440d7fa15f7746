-- The distinct complete delivered rows.
-- uses: complete_deliveries
SELECT DISTINCT * EXCLUDE (file_name, line_no, landed_at) FROM complete_deliveries

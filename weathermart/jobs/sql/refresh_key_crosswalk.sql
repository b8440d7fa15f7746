-- The members whose id differs once everything is built again with the deliveries included.
-- uses: published_members, merge_weather_corrections
WITH all_retail AS (
    SELECT * FROM retail_transactions
    UNION ALL
    SELECT * EXCLUDE (file_name, line_no, landed_at) FROM retail_deliveries
)
SELECT table_name, old.id AS old_id, new.id AS new_id,
       CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed' ELSE 'rekeyed' END
           AS change_type
FROM published_members AS old
FULL JOIN (
    WITH retail_transactions AS (SELECT * FROM all_retail),
         weather_observations AS (SELECT * EXCLUDE origin FROM merge_weather_corrections)
    SELECT * FROM (${published_members})
) AS new USING (table_name, member)
WHERE old.id IS DISTINCT FROM new.id

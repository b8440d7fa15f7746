-- Station lines inside the UK box without a UK id.
-- uses: filter_bbox
SELECT count(*) AS violations FROM filter_bbox WHERE NOT starts_with(station_id, 'UK')

-- Each delivered weather line's status and, if it is usable, its typed fields.
WITH split AS (
    SELECT file_name, line_no, [nullif(field, '') FOR field IN string_split(raw_line, ',')] AS f
    FROM weather_delivery_lines
), judged AS (
    SELECT file_name,
           line_no,
           CASE WHEN len(f) <> 8 THEN 'field_count'
                WHEN f[1] IS NULL OR f[3] IS NULL THEN 'missing_key'
                WHEN NOT regexp_full_match(f[2], '[1-9][0-9]{7}')
                     OR try_strptime(f[2], '%Y%m%d') IS NULL THEN 'bad_date'
                WHEN NOT regexp_full_match(f[4], '-?[0-9]{1,9}') THEN 'bad_value'
                WHEN NOT regexp_full_match(f[8], '[0-9]{1,4}') THEN 'bad_time'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f END AS kept
    FROM split
)
SELECT file_name, line_no, status,
       kept[1] AS station_id, kept[2]::INT AS obs_date, kept[3] AS element_code,
       kept[4]::INT AS obs_value, kept[5] AS m_flag, kept[6] AS q_flag, kept[7] AS s_flag,
       kept[8]::INT AS obs_time
FROM judged

-- Nulls and duplicates of the raw retail rows.
-- uses: source_quality_report
SELECT * FROM source_quality_report WHERE dataset = 'retail_raw'

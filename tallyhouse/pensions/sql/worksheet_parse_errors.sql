-- uses: sheet_rows
WITH chosen AS (FROM sheet_rows WHERE is_latest AND asset_class = 'pension')
SELECT side, row_id, 'time_text' AS field, holder_id, time_text AS raw_text
FROM chosen WHERE malformed
UNION ALL
SELECT side, row_id, 'value_text', holder_id, value_text
FROM chosen WHERE value IS NULL AND trim(value_text, ' ') <> ''

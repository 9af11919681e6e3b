-- The valuations in every copy, on every known platform.
-- uses: sheet_rows
SELECT holder_id, platform, asset_class, version_stamp, is_latest, timestamp,
    arg_max(value, row_id) AS value
FROM sheet_rows
WHERE side = 'snapshot' AND asset_class IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL
GROUP BY ALL

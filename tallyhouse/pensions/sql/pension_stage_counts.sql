-- uses: sheet_rows, pot_events
SELECT holder_id,
    max(version_stamp) FILTER (side = 'snapshot') AS snapshot_version,
    max(version_stamp) FILTER (side = 'cashflow') AS cashflow_version,
    count(*) FILTER (side = 'snapshot') AS raw_snapshots,
    count(*) FILTER (side = 'cashflow') AS raw_cashflows,
    count(*) FILTER (side = 'snapshot' AND asset_class = 'pension' AND NOT malformed)
        AS cleansed_snapshots,
    count(*) FILTER (side = 'cashflow' AND asset_class = 'pension' AND NOT malformed)
        AS cleansed_cashflows,
    (SELECT count(*) FROM pot_events e WHERE e.holder_id = r.holder_id) AS performance_rows
FROM sheet_rows r
WHERE is_latest
GROUP BY holder_id

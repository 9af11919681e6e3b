-- uses: pension_rows
SELECT holder_id, platform,
    count(*) FILTER (side = 'snapshot') AS snapshot_rows,
    count(*) FILTER (side = 'cashflow') AS cashflow_rows,
    CASE WHEN snapshot_rows = 0 THEN 'no_snapshots' WHEN cashflow_rows = 0 THEN 'no_cashflows'
        ELSE 'both' END AS status
FROM pension_rows
GROUP BY 1, 2

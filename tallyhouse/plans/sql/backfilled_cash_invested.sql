-- Each pot's cash invested at its event times, in the newest of the past runs that staged it.
-- uses: sheet_rows
WITH copies AS (
    SELECT DISTINCT holder_id, side, version_stamp FROM sheet_rows
), seen AS (
    SELECT holder_id, runs.version_stamp AS run, copies.side,
        max(copies.version_stamp) AS version_stamp
    FROM copies runs JOIN copies USING (holder_id)
    WHERE copies.version_stamp <= runs.version_stamp
    GROUP BY 1, 2, 3
), run_rows AS (
    FROM seen JOIN sheet_rows USING (holder_id, side, version_stamp)
    WHERE asset_class = 'pension' AND NOT malformed
    QUALIFY bool_or(side = 'snapshot') OVER (PARTITION BY holder_id, platform, run)
), series AS (
    SELECT holder_id, platform, run, timestamp,
        sum(sum(value) FILTER (side = 'cashflow'))
            OVER (PARTITION BY holder_id, platform, run ORDER BY timestamp) AS invested
    FROM run_rows
    WHERE timestamp IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT holder_id, platform, timestamp,
    CASE WHEN abs(invested) % 0.02 = 0.005 THEN trunc(invested * 100) * 0.01
        ELSE round(invested, 2) END AS cash_invested
FROM series
WHERE invested IS NOT NULL
QUALIFY run = max(run) OVER (PARTITION BY holder_id, platform)

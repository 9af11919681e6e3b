-- The times at which performance is reported for each pot.
-- uses: pension_rows, cashflows
SELECT DISTINCT holder_id, platform, timestamp
FROM pension_rows
SEMI JOIN (FROM pension_rows WHERE side = 'snapshot') USING (holder_id, platform)
JOIN (SELECT holder_id, platform, min(timestamp) AS funded_at FROM cashflows GROUP BY 1, 2)
    USING (holder_id, platform)
WHERE timestamp >= funded_at

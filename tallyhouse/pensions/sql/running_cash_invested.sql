-- uses: pension_rows
SELECT row_id, holder_id, platform, timestamp, value::DOUBLE AS value,
    CASE WHEN value IS NOT NULL
        THEN (sum(value) OVER (PARTITION BY holder_id, platform ORDER BY timestamp, row_id))::DOUBLE
    END AS cash_invested
FROM pension_rows
WHERE side = 'cashflow' AND timestamp IS NOT NULL

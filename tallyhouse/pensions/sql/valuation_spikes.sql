-- uses: pension_period_returns
WITH neighboured AS (
    SELECT arriving.holder_id, arriving.platform, arriving.end_at AS timestamp,
        arriving.end_value AS valuation,
        round(arriving.start_value + arriving.net_flow, 4) AS implied_by_previous,
        round(leaving.end_value - leaving.net_flow, 4) AS implied_by_next
    FROM pension_period_returns arriving
    JOIN pension_period_returns leaving ON leaving.holder_id = arriving.holder_id
        AND leaving.platform = arriving.platform AND leaving.start_at = arriving.end_at
)
SELECT *,
    CASE WHEN valuation > 3 * greatest(implied_by_previous, implied_by_next) THEN 'too_high'
        WHEN 3 * valuation < least(implied_by_previous, implied_by_next) THEN 'too_low' END AS kind
FROM neighboured
WHERE implied_by_previous > 0 AND implied_by_next > 0 AND kind IS NOT NULL

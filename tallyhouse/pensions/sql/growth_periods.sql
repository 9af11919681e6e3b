-- uses: pension_period_returns
SELECT *, greatest(1 + period_return, 0) AS factor, epoch(end_at - start_at) AS elapsed
FROM pension_period_returns
WHERE period_return IS NOT NULL

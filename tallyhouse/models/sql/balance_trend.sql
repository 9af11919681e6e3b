-- uses: daily_balances
SELECT account_id, count(*) AS day_count, last_date,
    regr_slope(closing_balance, date - last_date) AS slope_per_day,
    regr_intercept(closing_balance, date - last_date - 30) AS projected_balance
FROM (
    SELECT *, max(date) OVER (PARTITION BY account_id) AS last_date
    FROM daily_balances
    WHERE closing_balance IS NOT NULL
)
GROUP BY account_id, last_date
HAVING count(*) >= 2

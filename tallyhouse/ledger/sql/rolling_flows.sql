-- uses: exact_daily_balances
SELECT d.account_id, d.date,
    (sum(past.withdrawals) FILTER (d.date - past.date < 7))::DOUBLE AS withdrawals_7d,
    sum(past.withdrawals)::DOUBLE AS withdrawals_30d, sum(past.deposits)::DOUBLE AS deposits_30d,
    sum(past.fees)::DOUBLE AS fees_30d, count(*) AS active_days_30d
FROM exact_daily_balances d
JOIN exact_daily_balances past
    ON past.account_id = d.account_id AND d.date - past.date BETWEEN 0 AND 29
GROUP BY 1, 2

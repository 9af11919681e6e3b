-- uses: exact_daily_balances
SELECT account_id, strftime(date, '%Y-%m') AS month,
    first(d.opening_balance ORDER BY date)::DOUBLE AS opening_balance,
    last(d.closing_balance ORDER BY date)::DOUBLE AS closing_balance,
    (last(d.closing_balance ORDER BY date) - first(d.opening_balance ORDER BY date))::DOUBLE
        AS net_change,
    count(*) AS active_days, sum(transaction_count)::BIGINT AS transaction_count,
    sum(deposits)::DOUBLE AS deposits, sum(withdrawals)::DOUBLE AS withdrawals,
    sum(fees)::DOUBLE AS fees
FROM exact_daily_balances d
GROUP BY 1, 2

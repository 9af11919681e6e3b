-- uses: exact_daily_balances
SELECT account_id,
    last(closing_balance ORDER BY date)::DOUBLE AS current_balance,
    sum(deposits)::DOUBLE AS total_deposits,
    sum(withdrawals)::DOUBLE AS total_withdrawals,
    sum(fees)::DOUBLE AS total_fees,
    format('£{:,.2f}', current_balance) AS balance_label,
    format('£{:,.2f}', total_deposits) AS deposits_label,
    format('£{:,.2f}', total_withdrawals) AS withdrawals_label,
    format('£{:,.2f}', total_fees) AS fees_label
FROM exact_daily_balances
GROUP BY account_id

-- uses: daily_balances
SELECT account_id, date, row_number() OVER (PARTITION BY account_id ORDER BY date) AS position,
    closing_balance, net_change, if(net_change > 0, 'positive', 'non_positive') AS change_sign
FROM daily_balances

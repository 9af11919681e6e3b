-- uses: daily_balances
SELECT account_id, date, strftime(date, '%Y-%m') AS month, day(date)::INTEGER AS day,
    dayname(date) AS weekday, net_change, closing_balance,
    0 - max(abs(net_change)) OVER (PARTITION BY account_id) AS range_low,
    max(abs(net_change)) OVER (PARTITION BY account_id) AS range_high
FROM daily_balances

-- uses: daily_balances
SELECT account_id, count(date) AS day_count, count(*) FILTER (closing_balance < 0) AS negative_days,
    min(closing_balance) AS lowest_balance, count(date) = 0 AS is_empty
FROM (SELECT account_id FROM accounts UNION SELECT account_id FROM statement_lines)
LEFT JOIN daily_balances USING (account_id)
GROUP BY account_id

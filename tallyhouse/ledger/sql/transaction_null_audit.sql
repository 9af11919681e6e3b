-- uses: transactions
SELECT account_id, count(*) AS transaction_count,
    count(*) - count(datetime) AS null_datetimes,
    count(*) - count(amount) AS null_amounts,
    count(*) - count(running_balance) AS null_balances,
    null_datetimes + null_amounts + null_balances > 0 AS has_warning
FROM transactions
GROUP BY account_id

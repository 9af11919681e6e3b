-- uses: daily_balances
WITH calendar AS (
    SELECT account_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_balances
    GROUP BY account_id
)
SELECT c.account_id, c.date, known.closing_balance AS balance, known.date AS balance_date,
    coalesce(own.transaction_count, 0) AS transaction_count
FROM calendar c
LEFT JOIN daily_balances own ON own.account_id = c.account_id AND own.date = c.date
ASOF LEFT JOIN (FROM daily_balances WHERE closing_balance IS NOT NULL) known
    ON known.account_id = c.account_id AND c.date >= known.date

-- uses: statement_cleanse
SELECT line_id, account_id, datetime, running_balance,
    min(datetime) FILTER (running_balance >= 0)
        OVER (booked ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovered_at
FROM statement_cleanse
WHERE datetime IS NOT NULL AND running_balance IS NOT NULL
WINDOW booked AS (PARTITION BY account_id ORDER BY datetime, line_id)
QUALIFY running_balance < 0 AND lag(running_balance, 1, 0) OVER booked >= 0

-- uses: transactions
WITH steps AS (
    SELECT *, lag(line_id) OVER booked AS previous_line_id,
        lag(running_balance) OVER booked + amount AS expected
    FROM transactions
    WHERE datetime IS NOT NULL
    WINDOW booked AS (PARTITION BY account_id ORDER BY datetime, line_id)
)
SELECT line_id, account_id, datetime, previous_line_id, expected::DOUBLE AS expected_balance,
    running_balance::DOUBLE AS running_balance, (running_balance - expected)::DOUBLE AS difference
FROM steps
WHERE abs(running_balance - expected) >= 0.01

-- Dated transactions with their null amounts and balances worked out from their neighbours.
-- Rows with no null amount between them share a stretch, in which a balance differs from the
-- running total by the same offset as the nearest stated balance does.
-- uses: transactions
WITH totalled AS (
    SELECT line_id, account_id, datetime, amount, running_balance,
        count(*) OVER past - count(amount) OVER past AS stretch,
        coalesce(sum(amount) OVER past, 0) AS total
    FROM transactions
    WHERE datetime IS NOT NULL
    WINDOW past AS (PARTITION BY account_id ORDER BY datetime, line_id)
), reached AS (
    SELECT *,
        total + lag(running_balance - total IGNORE NULLS) OVER unbroken AS forward,
        total + lead(running_balance - total IGNORE NULLS) OVER unbroken AS backward
    FROM totalled
    WINDOW unbroken AS (PARTITION BY account_id, stretch ORDER BY datetime, line_id)
), filled AS (
    SELECT *, coalesce(running_balance, forward, backward) AS balance,
        balance - lag(balance) OVER (PARTITION BY account_id ORDER BY datetime, line_id) AS step
    FROM reached
)
SELECT line_id, account_id, datetime, coalesce(filled.amount, step) AS amount,
    balance AS running_balance,
    CASE WHEN filled.amount IS NOT NULL THEN 'stated'
        WHEN step IS NOT NULL THEN 'derived'
        ELSE 'missing' END AS amount_source,
    CASE WHEN filled.running_balance IS NOT NULL THEN 'stated'
        WHEN forward IS NOT NULL THEN 'forward'
        WHEN backward IS NOT NULL THEN 'backward'
        ELSE 'missing' END AS balance_source
FROM filled

-- The last amount that an account paid a payee on each day, and the days since it last did.
-- uses: transactions
SELECT account_id, merchant, datetime::DATE AS date,
    last(-amount ORDER BY datetime, line_id) AS paid,
    date - lag(date) OVER (PARTITION BY account_id, merchant ORDER BY date) AS gap
FROM transactions
WHERE datetime IS NOT NULL AND amount < 0 AND merchant IS NOT NULL
GROUP BY 1, 2, 3

-- Daily balances as decimals. A tie that would round to an odd penny is cut off instead.
-- uses: transactions
WITH days AS (
    SELECT account_id, datetime::DATE AS date, count(*) AS transaction_count,
        first(running_balance - amount ORDER BY datetime, line_id) AS opening,
        last(running_balance ORDER BY datetime, line_id) AS closing,
        coalesce(sum(amount) FILTER (transaction_type = 'transfer_in'), 0) AS paid_in,
        coalesce(sum(amount) FILTER (transaction_type IN ('transfer_out', 'card')), 0) AS paid_out,
        coalesce(sum(amount) FILTER (transaction_type = 'fee'), 0) AS charged
    FROM transactions
    WHERE datetime IS NOT NULL
    GROUP BY 1, 2
), rounded AS (
    SELECT *,
        [CASE WHEN abs(x) % 0.02 = 0.005 THEN trunc(x * 100) * 0.01 ELSE round(x, 2) END
            FOR x IN [opening, closing, closing - opening, paid_in, abs(paid_out), abs(charged)]
        ] AS pence
    FROM days
)
SELECT account_id, date, pence[1] AS opening_balance, pence[2] AS closing_balance,
    pence[3] AS net_change, transaction_count, pence[4] AS deposits, pence[5] AS withdrawals,
    pence[6] AS fees
FROM rounded

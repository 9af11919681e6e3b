-- uses: transactions, transactions_in_gbp
WITH external_flows AS (
    SELECT own.holder_id, datetime, amount_gbp,
        CASE WHEN amount_gbp > 0 AND transaction_type <> 'card' THEN 'income'
            WHEN amount_gbp < 0 AND transaction_type = 'transfer_out' AND asset_class = 'pension'
                THEN 'pension'
            ELSE 'spending' END AS kind
    FROM transactions t
    JOIN transactions_in_gbp USING (line_id)
    JOIN accounts own ON own.account_id = t.account_id
    LEFT JOIN accounts peer ON peer.account_id = t.peer_account_id
    LEFT JOIN platforms ON platform = counterparty
    WHERE datetime IS NOT NULL AND own.holder_id IS DISTINCT FROM peer.holder_id
)
SELECT holder_id, strftime(datetime, '%Y-%m') AS month,
    coalesce(sum(amount_gbp) FILTER (kind = 'income'), 0) AS income,
    coalesce(sum(-amount_gbp) FILTER (kind = 'spending'), 0) AS spending,
    coalesce(sum(-amount_gbp) FILTER (kind = 'pension'), 0) AS pension_payments,
    count(*) - count(amount_gbp) AS unconverted,
    (income - spending) / nullif(income, 0) AS savings_rate
FROM external_flows
GROUP BY 1, 2

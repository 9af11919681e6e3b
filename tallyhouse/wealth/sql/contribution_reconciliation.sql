-- uses: transactions, cashflows
WITH payments AS (
    SELECT line_id, holder_id, platform, datetime::DATE AS paid_on, -amount AS paid
    FROM transactions JOIN accounts USING (account_id) JOIN platforms ON platform = counterparty
    WHERE transaction_type = 'transfer_out' AND amount < 0 AND datetime IS NOT NULL
        AND asset_class = 'pension'
)
SELECT line_id, p.holder_id, p.platform, paid_on, paid::DOUBLE AS amount, row_id AS cashflow_row_id,
    (timestamp::DATE - paid_on)::INTEGER AS lag_days
FROM payments p
LEFT JOIN cashflows c ON c.holder_id = p.holder_id AND c.platform = p.platform AND value = paid
    AND timestamp::DATE BETWEEN paid_on AND paid_on + 5
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY timestamp, row_id) = 1

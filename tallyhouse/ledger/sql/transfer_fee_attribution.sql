-- uses: transactions
WITH charges AS (
    SELECT *, regexp_replace(stripped, '^Bank Charges for[\t-\r\x85\pZ]*', '') AS charged_ref
    FROM transactions
    WHERE stripped ^@ 'Bank Charges for'
)
SELECT c.line_id, c.account_id, charged_ref, (-c.amount)::DOUBLE AS fee,
    t.line_id AS charged_line_id, t.amount::DOUBLE AS charged_amount,
    100 * fee / nullif(abs(charged_amount), 0) AS fee_percentage
FROM charges c
LEFT JOIN (FROM transactions WHERE transaction_type <> 'fee' AND txn_ref <> '') t
    ON t.account_id = c.account_id AND t.txn_ref = charged_ref
QUALIFY row_number() OVER (PARTITION BY c.line_id ORDER BY t.line_id) = 1

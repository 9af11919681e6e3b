-- uses: transactions
WITH between_accounts AS (
    FROM transactions WHERE datetime IS NOT NULL AND peer_account_id <> account_id
)
SELECT line_id, 'out' AS direction, account_id AS from_account_id,
    peer_account_id AS to_account_id, -amount AS amount, datetime
FROM between_accounts t WHERE transaction_type = 'transfer_out' AND t.amount < 0
UNION ALL
SELECT line_id, 'in', peer_account_id, account_id, amount, datetime
FROM between_accounts WHERE transaction_type = 'transfer_in' AND amount > 0

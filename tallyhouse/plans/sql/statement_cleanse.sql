-- uses: transactions
SELECT line_id, account_id, datetime, amount::DOUBLE AS amount,
    running_balance::DOUBLE AS running_balance, currency, transaction_type, description
FROM transactions

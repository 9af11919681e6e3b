-- uses: transactions
SELECT *, -amount AS spend FROM transactions WHERE transaction_type = 'card' AND amount < 0

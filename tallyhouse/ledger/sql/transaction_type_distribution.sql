-- uses: transactions
SELECT account_id, transaction_type, count(*) AS transaction_count,
    (row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, transaction_type))::INTEGER
        AS position
FROM transactions
GROUP BY 1, 2

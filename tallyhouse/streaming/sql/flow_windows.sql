-- uses: transactions
SELECT window_start, coalesce(upper(currency), 'unknown') AS currency, transaction_type,
    count(*) AS transaction_count, coalesce(sum(amount), 0)::DOUBLE AS net_amount
FROM (SELECT *, datetime::DATE - unnest(range(7))::INTEGER AS window_start FROM transactions)
WHERE datetime IS NOT NULL
GROUP BY 1, 2, 3

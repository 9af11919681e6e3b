-- uses: transactions, transactions_in_gbp
WITH flows AS (
    SELECT t.account_id, strftime(datetime, '%Y-%m') AS in_month, transaction_type AS of_type,
        coalesce(home_area, 'unknown') AS in_area, amount_gbp
    FROM transactions t
    JOIN transactions_in_gbp USING (line_id)
    LEFT JOIN accounts a ON a.account_id = t.account_id
    WHERE datetime IS NOT NULL
)
SELECT coalesce(in_month, '(all)') AS month, coalesce(in_area, '(all)') AS home_area,
    coalesce(of_type, '(all)') AS transaction_type,
    count(*) AS transaction_count, count(DISTINCT account_id) AS account_count,
    count(*) - count(amount_gbp) AS unconverted,
    sum(greatest(amount_gbp, 0)) AS money_in, sum(greatest(-amount_gbp, 0)) AS money_out
FROM flows
GROUP BY CUBE (in_month, in_area, of_type)
HAVING count(*) > 0

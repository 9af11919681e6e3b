-- uses: typed_lines, transactions, daily_balances
SELECT line.account_id, count(*) AS raw_lines,
    count(*) FILTER (line.malformed) AS malformed_lines,
    count(*) FILTER (NOT line.malformed AND kept.line_id IS NULL) AS repeated_lines,
    count(kept.line_id) AS transaction_count,
    count(kept.line_id) - count(kept.datetime) AS undated_transactions,
    (SELECT count(*) FROM daily_balances d WHERE d.account_id = line.account_id) AS daily_rows
FROM typed_lines line LEFT JOIN transactions kept ON kept.line_id = line.line_id
GROUP BY line.account_id

-- uses: typed_lines, transactions
SELECT line.line_id, line.account_id, kept.line_id AS kept_line_id,
    line.statement_id = kept.statement_id AS same_statement,
    line.running_balance IS DISTINCT FROM kept.running_balance AS balance_differs,
    coalesce(line.txn_ref <> kept.txn_ref, false) AS ref_differs
FROM typed_lines line
JOIN transactions kept ON kept.account_id = line.account_id
    AND kept.datetime IS NOT DISTINCT FROM line.datetime
    AND kept.amount IS NOT DISTINCT FROM line.amount
    AND kept.description IS NOT DISTINCT FROM line.description
WHERE NOT line.malformed AND line.line_id <> kept.line_id

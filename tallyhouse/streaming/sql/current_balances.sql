-- uses: statement_cleanse
SELECT account_id, line_id, datetime AS as_of, running_balance,
    (SELECT max(loaded_at) FROM statement_lines l WHERE l.account_id = t.account_id)
        AS last_loaded_at
FROM statement_cleanse t
WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY datetime DESC, line_id DESC) = 1

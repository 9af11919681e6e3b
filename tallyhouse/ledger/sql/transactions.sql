-- The first readable line of each transaction, with exact amounts.
-- uses: typed_lines
SELECT *,
    nullif(
        regexp_replace(
            trim(regexp_replace(lower(counterparty), ' +', ' ', 'g'), ' '), ' #\d+$', ''
        ),
        ''
    ) AS merchant
FROM typed_lines
WHERE NOT malformed
QUALIFY line_id = min(line_id) OVER (PARTITION BY account_id, datetime, amount, description)

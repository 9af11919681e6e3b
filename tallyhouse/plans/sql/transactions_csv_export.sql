-- uses: statement_cleanse, missing_tokens
SELECT account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY datetime NULLS LAST, line_id) AS position,
    datetime, amount, running_balance,
    if(currency IN (FROM missing_tokens), NULL, currency) AS currency,
    transaction_type,
    if(description IN (FROM missing_tokens), NULL, description) AS description
FROM statement_cleanse

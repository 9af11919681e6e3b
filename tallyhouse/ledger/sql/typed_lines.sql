-- Every loaded line with its time and numbers parsed, its description stripped, and its type.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
                date_time, '\d\d?-\d\d?-\d{4} ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.\d{1,6}')
            AND regexp_extract(date_time, '\d{4}') BETWEEN '1678' AND '2261'
            THEN try_strptime(date_time, '%d-%m-%Y %H:%M:%S.%f') END AS datetime,
        [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(text AS DECIMAL(18, 4)) END
            FOR text IN [amount, running_balance]] AS numbers,
        regexp_replace(description, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
    FROM statement_lines
)
SELECT * EXCLUDE (numbers, amount, running_balance),
    amount AS amount_text,
    running_balance AS balance_text,
    numbers[1]::DECIMAL(28, 4) AS amount,
    numbers[2]::DECIMAL(28, 4) AS running_balance,
    datetime IS NULL AND coalesce(date_time, '') <> '' AS malformed,
    CASE WHEN stripped = 'GBP Assets service fee' OR stripped ^@ 'Bank Charges for' THEN 'fee'
        WHEN stripped ^@ 'Received money' THEN 'transfer_in'
        WHEN stripped ^@ 'Sent money' THEN 'transfer_out'
        WHEN stripped ^@ 'Card transaction' THEN 'card'
        ELSE 'other' END AS transaction_type
FROM parsed

-- uses: transactions
SELECT coalesce(array_to_string(regexp_extract_all(description, '[^\t-\r\x85\pZ]+')[1:2], ' '), '')
        AS opening_words,
    count(*) AS transaction_count, count(DISTINCT account_id) AS account_count,
    min(line_id) AS first_line_id
FROM transactions
WHERE transaction_type = 'other'
GROUP BY 1

-- The five required fields of every record of the files that have them all.
-- uses: statement_header_check, missing_tokens
WITH picked AS (
    SELECT file_id, line.record_no, account_id,
        [line.cells[list_position(header.cells, name)]
            FOR name IN ['Date Time', 'Amount', 'Currency', 'Description', 'Running Balance']
        ] AS texts,
        (SELECT list(token) FROM missing_tokens) AS tokens
    FROM upload_records line
    JOIN upload_records header USING (file_id, account_id)
    JOIN statement_header_check USING (file_id, account_id)
    WHERE accepted AND header.record_no = 0 AND line.record_no > 0
), cleared AS (
    SELECT *, [CASE WHEN NOT list_contains(tokens, text) THEN text END FOR text IN texts] AS fields
    FROM picked
)
SELECT file_id, record_no, account_id, fields[1] AS date_time, fields[2] AS amount,
    fields[3] AS currency, fields[4] AS description, fields[5] AS running_balance
FROM cleared

-- The cells of every record of the uploaded files. The header is record 0.
WITH cut AS (
    SELECT file_id, account_id,
        regexp_extract_all(
            regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'
        ) AS records
    FROM statement_files
), numbered AS (
    SELECT file_id, account_id, generate_subscripts(records, 1) - 1 AS record_no,
        unnest(records) AS record
    FROM cut
)
SELECT file_id, account_id, record_no,
    [CASE WHEN field ^@ '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
FROM numbered

-- uses: upload_records
WITH headers AS (
    SELECT file_id, account_id, coalesce(cells, []) AS names
    FROM statement_files
    LEFT JOIN (FROM upload_records WHERE record_no = 0) USING (file_id, account_id)
)
SELECT file_id, account_id, len(names)::INTEGER AS column_count,
    nullif(array_to_string(
        [name FOR name IN ['Date Time', 'Amount', 'Currency', 'Description', 'Running Balance']
            IF NOT list_contains(names, name)],
        ', '
    ), '') AS missing_columns,
    missing_columns IS NULL AS accepted
FROM headers

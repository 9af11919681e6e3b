-- The records that have fewer or more fields than their file's header.
-- uses: statement_header_check
SELECT file_id, account_id, line.record_no, len(header.cells)::INTEGER AS expected_fields,
    len(line.cells)::INTEGER AS found_fields,
    nullif(array_to_string(
        [name FOR name IN ['Date Time', 'Amount', 'Currency', 'Description', 'Running Balance']
            IF list_position(header.cells, name) > len(line.cells)],
        ', '
    ), '') AS absent_columns
FROM upload_records line
JOIN upload_records header USING (file_id, account_id)
JOIN statement_header_check USING (file_id, account_id)
WHERE accepted AND header.record_no = 0 AND len(line.cells) <> len(header.cells)

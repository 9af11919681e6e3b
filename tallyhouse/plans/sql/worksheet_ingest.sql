-- uses: landed_headers
SELECT holder_id,
    if(sheet_name = 'Balance Sheet', 'asset_snapshots_raw', 'cashflows_raw') AS dataset,
    row_no, place::INTEGER AS column_no,
    nullif(header[place], '') AS column_name, nullif(cells[place], '') AS cell
FROM (SELECT *, unnest(generate_series(1, len(header))) AS place FROM landed_headers)
JOIN worksheet_rows USING (holder_id, sheet_name)
WHERE row_no > 1

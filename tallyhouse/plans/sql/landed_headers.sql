-- The header of each sheet of the workbooks that have both.
SELECT holder_id, sheet_name, cells AS header
FROM worksheet_rows
WHERE row_no = 1 AND sheet_name IN ('Balance Sheet', 'Pension Cashflows')
QUALIFY count(*) OVER (PARTITION BY holder_id) = 2

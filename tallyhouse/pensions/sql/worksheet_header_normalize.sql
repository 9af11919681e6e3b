WITH headers AS (
    SELECT holder_id, sheet_name, unnest(generate_series(1, len(cells)))::INTEGER AS column_no,
        coalesce(unnest(cells), '') AS raw_name
    FROM worksheet_rows
    WHERE row_no = 1 AND sheet_name IN ('Balance Sheet', 'Pension Cashflows')
), named AS (
    SELECT *, replace(lower(raw_name), ' ', '_') AS clean_name FROM headers
)
SELECT *,
    CASE WHEN clean_name IN ('timestamp', 'value') THEN 'typed'
        WHEN clean_name = 'token_amount' AND sheet_name = 'Balance Sheet' THEN 'dropped'
        ELSE 'kept' END AS action,
    clean_name <> '' AND count(*) OVER (PARTITION BY holder_id, sheet_name, clean_name) > 1
        AS collides,
    (
        SELECT count(*) FROM worksheet_rows r
        WHERE r.holder_id = named.holder_id AND r.sheet_name = named.sheet_name
            AND r.row_no > 1 AND r.cells[column_no] <> ''
    ) AS filled_cells
FROM named

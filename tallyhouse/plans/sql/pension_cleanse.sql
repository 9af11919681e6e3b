-- uses: pension_rows
SELECT side, row_id, holder_id, platform, timestamp, value::DOUBLE AS value, entry_note
FROM pension_rows

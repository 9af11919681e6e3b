-- uses: sheet_rows
FROM sheet_rows WHERE is_latest AND asset_class = 'pension' AND NOT malformed

-- uses: typed_lines
SELECT line_id, 'date_time' AS field, account_id, date_time AS raw_text
FROM typed_lines WHERE malformed
UNION ALL
SELECT line_id, 'amount', account_id, amount_text
FROM typed_lines WHERE amount IS NULL AND amount_text <> ''
UNION ALL
SELECT line_id, 'running_balance', account_id, balance_text
FROM typed_lines WHERE running_balance IS NULL AND balance_text <> ''

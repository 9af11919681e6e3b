-- uses: card_payments
SELECT line_id, account_id, merchant, spend::DOUBLE AS spend,
    lag(line_id) OVER alike AS previous_line_id,
    (epoch_us(datetime) - epoch_us(lag(datetime) OVER alike)) / 1e6 AS seconds_apart
FROM card_payments
WHERE datetime IS NOT NULL AND merchant IS NOT NULL
WINDOW alike AS (PARTITION BY account_id, merchant, spend ORDER BY datetime, line_id)
QUALIFY seconds_apart <= 600

-- uses: card_payments
WITH centred AS (
    SELECT line_id, account_id, spend,
        median(spend::DECIMAL(28, 6)) OVER (PARTITION BY account_id) AS centre
    FROM card_payments
    QUALIFY count(*) OVER (PARTITION BY account_id) >= 20
), spread AS (
    SELECT *, median(abs(spend - centre)) OVER (PARTITION BY account_id) AS deviation FROM centred
)
SELECT line_id, account_id, spend::DOUBLE AS spend, centre::DOUBLE AS median_spend,
    deviation::DOUBLE AS median_deviation, (spend - centre)::DOUBLE / deviation AS score
FROM spread
WHERE deviation > 0 AND spend - centre > 10 * deviation

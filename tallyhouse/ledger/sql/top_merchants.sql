-- uses: card_payments
WITH shops AS (
    SELECT account_id, merchant, count(*) AS payment_count, sum(spend) AS spent,
        sum(sum(spend)) OVER (PARTITION BY account_id) AS account_spent
    FROM card_payments
    GROUP BY 1, 2
)
SELECT account_id, merchant,
    (row_number() OVER (PARTITION BY account_id ORDER BY spent DESC, merchant))::INTEGER
        AS position,
    payment_count, spent::DOUBLE AS total_spend, spent::DOUBLE / account_spent AS spend_share
FROM shops
WHERE merchant IS NOT NULL
QUALIFY position <= 10

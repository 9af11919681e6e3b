-- uses: card_payments
WITH counts AS (
    SELECT strftime(datetime, '%Y-%m') AS month, merchant, count(*) AS estimated_payments
    FROM card_payments
    WHERE datetime IS NOT NULL AND merchant IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, merchant,
    (sum(estimated_payments) OVER (PARTITION BY month))::BIGINT AS month_payments,
    estimated_payments
FROM counts
QUALIFY estimated_payments >= 0.01 * month_payments

-- uses: payment_days
SELECT account_id, merchant, date AS changed_on,
    CASE WHEN min(gap) OVER gaps >= 6 AND max(gap) OVER gaps <= 8 THEN 'weekly'
        WHEN min(gap) OVER gaps >= 27 AND max(gap) OVER gaps <= 34 THEN 'monthly' END AS cadence,
    (min(paid) OVER earlier)::DOUBLE AS old_amount, paid::DOUBLE AS new_amount,
    100 * (new_amount - old_amount) / old_amount AS change_percentage
FROM payment_days
WINDOW gaps AS (PARTITION BY account_id, merchant ORDER BY date ROWS 2 PRECEDING),
    earlier AS (
        PARTITION BY account_id, merchant ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
    )
QUALIFY count(*) OVER earlier = 3 AND min(paid) OVER earlier = max(paid) OVER earlier
    AND old_amount <> new_amount AND cadence IS NOT NULL

-- uses: payment_days
SELECT account_id, merchant,
    CASE WHEN count(*) FILTER (gap BETWEEN 6 AND 8) >= 0.75 * count(gap) THEN 'weekly'
        WHEN count(*) FILTER (gap BETWEEN 27 AND 34) >= 0.75 * count(gap) THEN 'monthly'
    END AS cadence,
    count(*) AS payment_days, max(date) AS last_date, arg_max(paid, date)::DOUBLE AS last_amount,
    (last_date + if(cadence = 'weekly', INTERVAL 7 DAY, INTERVAL 1 MONTH))::DATE AS next_due
FROM payment_days
GROUP BY 1, 2
HAVING count(*) >= 4 AND cadence IS NOT NULL

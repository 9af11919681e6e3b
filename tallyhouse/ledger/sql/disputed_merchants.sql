-- uses: reviewed_payments
SELECT merchant, count(*) AS reviewed, count(*) FILTER (verdict <> 'genuine') AS disputed,
    disputed / reviewed AS dispute_rate,
    (dispute_rate + 2 / reviewed
        - 2 * sqrt(dispute_rate * (1 - dispute_rate) / reviewed + 1 / reviewed ** 2)
    ) / (1 + 4 / reviewed) AS lowest_rate,
    sum(disputed) OVER () / sum(reviewed) OVER () AS usual_rate
FROM reviewed_payments
WHERE merchant IS NOT NULL AND verdict IS NOT NULL
GROUP BY 1
QUALIFY lowest_rate > usual_rate

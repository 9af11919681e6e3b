-- uses: reviewed_payments, double_charges, unusual_card_spend
WITH marked AS (
    SELECT *, 'double_charge' AS alert, 'charged_twice' AS complaint,
        line_id IN (SELECT line_id FROM double_charges) AS is_raised
    FROM reviewed_payments
    UNION ALL
    SELECT *, 'unusual_spend', 'wrong_amount', line_id IN (SELECT line_id FROM unusual_card_spend)
    FROM reviewed_payments
)
SELECT strftime(datetime, '%Y-%m') AS month, alert,
    count(*) FILTER (is_raised) AS raised,
    count(verdict) FILTER (is_raised) AS reviewed,
    count(*) FILTER (is_raised AND verdict = complaint) AS confirmed,
    count(*) FILTER (NOT is_raised AND verdict = complaint) AS missed,
    confirmed / nullif(reviewed, 0) AS precision,
    confirmed / nullif(confirmed + missed, 0) AS recall
FROM marked
WHERE datetime IS NOT NULL
GROUP BY 1, 2

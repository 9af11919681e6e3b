-- uses: card_payments
WITH marked AS (
    SELECT *,
        datetime > lag(datetime) OVER (PARTITION BY account_id ORDER BY datetime)
            + INTERVAL 10 MINUTE AS opens
    FROM card_payments
    WHERE datetime IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY datetime) AS run
    FROM marked
)
SELECT account_id, min(datetime) AS started_at, max(datetime) AS ended_at,
    count(*) AS payment_count, sum(spend)::DOUBLE AS total_spend
FROM numbered
GROUP BY account_id, run
HAVING count(*) >= 5

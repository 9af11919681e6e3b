-- uses: calendar_balances
WITH overdrawn AS (
    SELECT *, date - (row_number() OVER (PARTITION BY account_id ORDER BY date))::INTEGER AS spell
    FROM (SELECT *, max(date) OVER (PARTITION BY account_id) AS last_date FROM calendar_balances)
    WHERE balance < 0
)
SELECT account_id, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS days,
    min(balance) AS lowest_balance, max(date) = last_date AS ongoing
FROM overdrawn
GROUP BY account_id, spell, last_date

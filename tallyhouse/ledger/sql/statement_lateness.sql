-- uses: typed_lines
WITH first_copies AS (
    FROM typed_lines
    WHERE datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, datetime, amount, description ORDER BY loaded_at
    ) = 1
)
SELECT account_id, strftime(datetime, '%Y-%m') AS month, count(*) AS transaction_count,
    count(*) FILTER (loaded_at::DATE > last_day(datetime) + 14) AS late,
    max(loaded_at::DATE - datetime::DATE)::INTEGER AS longest_wait_days,
    max(loaded_at) AS complete_at
FROM first_copies
GROUP BY 1, 2

-- uses: daily_balances, stated_valuations, usable_rates
WITH observations AS (
    SELECT holder_id, account_id, upper(currency) AS currency, date::TIMESTAMP AS timestamp,
        closing_balance AS balance
    FROM daily_balances JOIN accounts USING (account_id)
    WHERE closing_balance IS NOT NULL
    UNION ALL BY NAME
    SELECT holder_id, platform, asset_class, timestamp, value FROM stated_valuations WHERE is_latest
), month_ends AS (
    SELECT holder_id, last_day(unnest(
        generate_series(date_trunc('month', min(timestamp)), max(timestamp), INTERVAL 1 MONTH)
    )) AS month_end
    FROM observations
    GROUP BY holder_id
), standing AS (
    FROM month_ends JOIN observations USING (holder_id)
    WHERE timestamp::DATE <= month_end
    QUALIFY timestamp
        = max(timestamp) OVER (PARTITION BY holder_id, month_end, account_id, platform)
), converted AS (
    SELECT s.*, balance * if(s.currency = 'GBP', 1, rate) AS pounds
    FROM standing s
    ASOF LEFT JOIN usable_rates r ON r.currency = s.currency AND month_end >= rate_date
)
SELECT holder_id, month_end, coalesce(sum(pounds), 0) AS bank_value,
    coalesce(sum(value) FILTER (asset_class = 'pension'), 0)::DOUBLE AS pension_value,
    coalesce(sum(value) FILTER (asset_class <> 'pension'), 0)::DOUBLE AS other_value,
    bank_value + pension_value + other_value AS net_worth,
    count(balance) - count(pounds) AS unconverted_accounts
FROM converted
GROUP BY 1, 2

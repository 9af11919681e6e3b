-- uses: valuations, cashflows
WITH periods AS (
    SELECT holder_id, platform, timestamp AS end_at, lag(timestamp) OVER in_order AS start_at,
        lag(value) OVER in_order AS opening, value AS closing
    FROM valuations
    WINDOW in_order AS (PARTITION BY holder_id, platform ORDER BY timestamp)
    QUALIFY start_at IS NOT NULL
), funded AS (
    SELECT p.*, coalesce(sum(value), 0) AS flow,
        coalesce(sum(value * (epoch(end_at - timestamp) / epoch(end_at - start_at))), 0) AS weighted
    FROM periods p
    LEFT JOIN cashflows c ON c.holder_id = p.holder_id AND c.platform = p.platform
        AND timestamp > start_at AND timestamp <= end_at
    GROUP BY ALL
)
SELECT holder_id, platform, end_at, start_at, opening::DOUBLE AS start_value,
    closing::DOUBLE AS end_value, flow::DOUBLE AS net_flow,
    (closing - opening - flow)::DOUBLE AS market_gain,
    CASE WHEN opening + weighted >= 1 THEN market_gain / (opening + weighted) END AS period_return
FROM funded

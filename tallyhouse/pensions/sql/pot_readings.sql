-- Each pot evaluated at its own events, at its holder's events, and at every midnight.
-- uses: pot_events, cashflows, valuations
WITH spans AS (
    SELECT holder_id, platform, min(timestamp) AS first_at, max(timestamp) AS last_at
    FROM pot_events
    GROUP BY 1, 2
), midnights AS (
    SELECT *,
        unnest(generate_series(first_at::DATE::TIMESTAMP, last_at, INTERVAL 1 DAY)) AS timestamp
    FROM spans
), asked AS (
    SELECT 'own' AS grid, * FROM pot_events
    UNION
    SELECT 'daily', holder_id, platform, timestamp FROM midnights WHERE timestamp >= first_at
    UNION
    SELECT 'holder', holder_id, spans.platform, timestamp
    FROM spans JOIN pot_events USING (holder_id)
    WHERE timestamp >= first_at
)
SELECT a.*, c.invested,
    CASE WHEN v0.timestamp IS NULL THEN 'cost' WHEN v0.timestamp = a.timestamp THEN 'actual'
        WHEN v1.timestamp IS NULL THEN 'held' ELSE 'interpolated' END AS basis,
    if(basis = 'actual', v0.value, NULL) AS actual,
    coalesce(v0.value, c.invested)::DECIMAL(36, 12) + coalesce((
        (v1.value - v0.value)::DOUBLE * epoch(a.timestamp - v0.timestamp)
            / epoch(v1.timestamp - v0.timestamp)
    )::DECIMAL(36, 12), 0) AS imputed
FROM asked a
ASOF JOIN cashflows c
    ON c.holder_id = a.holder_id AND c.platform = a.platform AND a.timestamp >= c.timestamp
ASOF LEFT JOIN valuations v0
    ON v0.holder_id = a.holder_id AND v0.platform = a.platform AND a.timestamp >= v0.timestamp
ASOF LEFT JOIN valuations v1
    ON v1.holder_id = a.holder_id AND v1.platform = a.platform AND a.timestamp < v1.timestamp

-- uses: valuations, cashflows
SELECT v.holder_id, v.platform, v.value, invested,
    100 * (((v.value - invested) * 10000)::DOUBLE / (invested * 10000)::DOUBLE) AS gain
FROM (
    FROM valuations QUALIFY timestamp = max(timestamp) OVER (PARTITION BY holder_id, platform)
) v
ASOF JOIN cashflows c
    ON c.holder_id = v.holder_id AND c.platform = v.platform AND v.timestamp >= c.timestamp
WHERE invested > 0

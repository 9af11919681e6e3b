-- uses: cashflows, valuations
WITH RECURSIVE numbered AS (
    SELECT c.*, v.timestamp AS valued_at, v.value AS valued,
        row_number() OVER (PARTITION BY c.holder_id, c.platform ORDER BY c.timestamp, row_id)
            AS step
    FROM cashflows c
    ASOF LEFT JOIN valuations v
        ON v.holder_id = c.holder_id AND v.platform = c.platform AND c.timestamp > v.timestamp
), steps AS (
    SELECT *, coalesce(valued, 0) + (
        SELECT coalesce(sum(e.value), 0) FROM numbered e
        WHERE e.holder_id = n.holder_id AND e.platform = n.platform AND e.step < n.step
            AND (n.valued_at IS NULL OR e.timestamp > n.valued_at)
    ) AS worth
    FROM numbered n
), costs AS (
    SELECT DISTINCT holder_id, platform, 0::BIGINT AS step, 0::DOUBLE AS released, 0::DOUBLE AS cost
    FROM steps
    UNION ALL
    SELECT s.holder_id, s.platform, s.step,
        CASE WHEN value >= 0 THEN 0 WHEN -value >= worth THEN cost ELSE cost * -value / worth END
            AS freed,
        cost + greatest(value, 0) - freed
    FROM costs c
    JOIN steps s ON s.holder_id = c.holder_id AND s.platform = c.platform AND s.step = c.step + 1
)
SELECT row_id, holder_id, platform, timestamp, (-value)::DOUBLE AS withdrawn,
    released AS cost_released, withdrawn - released AS realised_gain, cost AS cost_after
FROM steps JOIN costs USING (holder_id, platform, step)
WHERE value < 0

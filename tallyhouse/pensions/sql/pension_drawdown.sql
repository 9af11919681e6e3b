-- uses: growth_periods
WITH indexed AS (
    SELECT *, product(factor) OVER (PARTITION BY holder_id, platform ORDER BY end_at) AS level
    FROM growth_periods
), ratios AS (
    SELECT *,
        level / greatest(1, max(level) OVER (PARTITION BY holder_id, platform ORDER BY end_at))
        AS ratio
    FROM indexed
)
SELECT holder_id, platform, worst_ratio,
    min(end_at) FILTER (ratio - worst_ratio <= 1e-9 AND 1 - worst_ratio > 1e-9) AS trough_at,
    arg_max(ratio, end_at) AS latest_ratio
FROM (SELECT *, min(ratio) OVER (PARTITION BY holder_id, platform) AS worst_ratio FROM ratios)
GROUP BY 1, 2, 3

-- uses: stated_valuations
WITH latest AS (
    FROM stated_valuations
    WHERE is_latest
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY holder_id, platform)
)
SELECT holder_id, asset_class, count(*) AS platform_count, sum(value)::DOUBLE AS total_value,
    total_value / nullif(sum(sum(value)) OVER (PARTITION BY holder_id), 0) AS share,
    min(timestamp) AS oldest_valuation_at
FROM latest
GROUP BY 1, 2

-- uses: pot_gains
WITH rivals AS (
    SELECT *, max(gain) OVER (
        PARTITION BY holder_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS best_other
    FROM pot_gains
)
SELECT platform, count(*) AS pot_count, sum(value)::DOUBLE AS total_value,
    sum(invested)::DOUBLE AS total_invested,
    100 * sum(value - invested)::DOUBLE / total_invested AS pooled_gain_percentage,
    median(gain) AS median_gain_percentage, count(best_other) AS contests,
    count(*) FILTER (gain > best_other) AS wins
FROM rivals
GROUP BY platform

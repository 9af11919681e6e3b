-- uses: cashflows
WITH months AS (
    SELECT holder_id, platform, date_trunc('month', timestamp) AS paid_in, sum(value) AS paid
    FROM cashflows
    WHERE value > 0
    GROUP BY 1, 2, 3
), horizons AS (
    SELECT holder_id, date_trunc('month', max(timestamp)) - INTERVAL 1 MONTH AS last_whole_month
    FROM pension_rows
    GROUP BY 1
)
SELECT holder_id, platform, strftime(paid_in + INTERVAL 1 MONTH, '%Y-%m') AS first_missed,
    coalesce(
        date_diff('month', paid_in, lead(paid_in) OVER pot) - 1,
        date_diff(
            'month', paid_in, greatest(last_whole_month, max(paid_in) OVER (PARTITION BY holder_id))
        )
    )::INTEGER AS months_missed,
    paid::DOUBLE AS last_paid, lead(paid_in) OVER pot IS NOT NULL AS resumed
FROM months JOIN horizons USING (holder_id)
WINDOW pot AS (PARTITION BY holder_id, platform ORDER BY paid_in)
QUALIFY count(*) OVER (pot RANGE INTERVAL 2 MONTH PRECEDING) = 3 AND months_missed > 0

-- uses: growth_periods
SELECT holder_id, platform, count(*) AS period_count, sum(elapsed) / 86400 AS covered_days,
    product(factor) AS growth_factor,
    CASE WHEN covered_days >= 365 THEN pow(growth_factor, 365 / covered_days) END AS annual_factor
FROM growth_periods
GROUP BY 1, 2

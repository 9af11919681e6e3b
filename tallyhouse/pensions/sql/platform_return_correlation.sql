-- uses: growth_periods
WITH monthly AS (
    SELECT platform, strftime(end_at, '%Y-%m') AS month, median(period_return) AS typical
    FROM growth_periods
    WHERE elapsed BETWEEN 20 * 86400 AND 40 * 86400
    GROUP BY 1, 2
)
SELECT a.platform AS platform_a, b.platform AS platform_b, count(*) AS month_count,
    CASE WHEN count(DISTINCT a.typical) > 1 AND count(DISTINCT b.typical) > 1
        THEN corr(a.typical, b.typical) END AS correlation
FROM monthly a JOIN monthly b ON a.month = b.month AND a.platform < b.platform
GROUP BY 1, 2
HAVING count(*) >= 6

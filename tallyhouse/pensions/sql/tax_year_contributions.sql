-- uses: cashflows
WITH years AS (
    SELECT holder_id,
        (year(timestamp) - if(strftime(timestamp, '%m-%d') < '04-06', 1, 0))::INTEGER AS tax_year,
        count(DISTINCT platform) AS platform_count,
        sum(greatest(value, 0))::DOUBLE AS paid_in, sum(greatest(-value, 0))::DOUBLE AS taken_out,
        sum(value) AS net
    FROM cashflows
    GROUP BY 1, 2
)
SELECT * EXCLUDE (net),
    (sum(net) OVER (PARTITION BY holder_id ORDER BY tax_year))::DOUBLE AS net_to_date
FROM years

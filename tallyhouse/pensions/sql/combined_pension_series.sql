-- uses: pot_readings
SELECT holder_id, timestamp, count(*) AS pot_count, sum(invested)::DOUBLE AS cash_invested,
    sum(imputed)::DOUBLE AS imputed_pension_value
FROM pot_readings
WHERE grid = 'holder'
GROUP BY 1, 2

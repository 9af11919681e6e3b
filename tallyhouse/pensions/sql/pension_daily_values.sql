-- uses: pot_readings
SELECT holder_id, platform, timestamp::DATE AS date, invested::DOUBLE AS cash_invested,
    imputed::DOUBLE AS imputed_pension_value, basis
FROM pot_readings
WHERE grid = 'daily'

-- A tie that would round to an odd hundredth is cut off instead.
-- uses: pot_readings
WITH rounded AS (
    SELECT *,
        [(CASE WHEN abs(x) % 0.02 = 0.005 THEN trunc(x * 100) * 0.01 ELSE round(x, 2) END)::DOUBLE
            FOR x IN [
                invested::DECIMAL(36, 12), actual, imputed,
                (actual - invested)::DECIMAL(36, 12),
                (100 * (actual - invested)::DOUBLE / nullif(invested, 0))::DECIMAL(36, 12),
                imputed - invested::DECIMAL(36, 12),
                (100 * (imputed::DOUBLE - invested) / nullif(invested, 0))::DECIMAL(36, 12)
            ]
        ] AS figures
    FROM pot_readings
    WHERE grid = 'own'
)
SELECT holder_id, platform, timestamp, figures[1] AS cash_invested, figures[2] AS pension_value,
    figures[3] AS imputed_pension_value, figures[4] AS gain_loss_absolute,
    figures[5] AS gain_loss_percentage, figures[6] AS imputed_gain_loss_absolute,
    figures[7] AS imputed_gain_loss_percentage
FROM rounded

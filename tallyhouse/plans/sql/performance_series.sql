-- uses: pension_performance
SELECT holder_id, platform, timestamp,
    row_number() OVER (PARTITION BY holder_id, platform ORDER BY timestamp) AS position,
    cash_invested, pension_value, imputed_pension_value, gain_loss_absolute, gain_loss_percentage,
    if(gain_loss_absolute > 0, 'positive', 'non_positive') AS gain_sign
FROM pension_performance

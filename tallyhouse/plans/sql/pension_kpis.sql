-- uses: pension_performance
SELECT holder_id, platform, timestamp, pension_value, cash_invested, gain_loss_absolute,
    gain_loss_percentage,
    format('£{:,.2f}', pension_value) AS value_label,
    format('£{:,.2f}', cash_invested) AS invested_label,
    format('£{:,.2f}', gain_loss_absolute) AS gain_label,
    format('{:.2f}%', gain_loss_percentage) AS percentage_label
FROM pension_performance
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY holder_id, platform)

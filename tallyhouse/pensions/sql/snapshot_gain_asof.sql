-- uses: pension_rows, cashflows
SELECT s.row_id, s.holder_id, s.platform, s.timestamp, s.value::DOUBLE AS pension_value,
    c.invested::DOUBLE AS cash_invested, c.timestamp AS last_cashflow_at,
    (s.value - c.invested)::DOUBLE AS gain_loss_absolute
FROM (FROM pension_rows WHERE side = 'snapshot' AND timestamp IS NOT NULL) s
ASOF LEFT JOIN cashflows c
    ON c.holder_id = s.holder_id AND c.platform = s.platform AND s.timestamp >= c.timestamp

-- uses: transactions, card_payments
SELECT r.line_id, r.account_id, r.amount::DOUBLE AS refund, p.line_id AS payment_line_id,
    CASE WHEN p.spend = r.amount THEN 'full' WHEN p.spend > r.amount THEN 'partial' ELSE 'none' END
        AS match_kind,
    (r.datetime::DATE - p.datetime::DATE)::INTEGER AS days_to_refund
FROM transactions r
LEFT JOIN card_payments p ON p.account_id = r.account_id AND p.merchant = r.merchant
    AND p.spend >= r.amount
    AND p.datetime < r.datetime AND p.datetime >= r.datetime - INTERVAL 90 DAY
WHERE r.transaction_type = 'card' AND r.amount > 0 AND r.datetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY r.line_id ORDER BY p.spend > r.amount, p.datetime DESC, p.line_id DESC
) = 1

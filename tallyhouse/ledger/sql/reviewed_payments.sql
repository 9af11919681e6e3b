-- Each card payment with the latest verdict on any of its lines.
-- uses: card_payments
SELECT line_id, datetime, merchant, (
    SELECT first(verdict ORDER BY reviewed_at DESC, verdict DESC NULLS LAST)
    FROM typed_lines repeated JOIN line_reviews USING (line_id)
    WHERE NOT repeated.malformed AND repeated.account_id = payment.account_id
        AND repeated.datetime IS NOT DISTINCT FROM payment.datetime
        AND repeated.amount = payment.amount AND repeated.description = payment.description
) AS verdict
FROM card_payments payment

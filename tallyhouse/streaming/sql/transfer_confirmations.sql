-- uses: transfer_legs
SELECT sent.line_id, sent.from_account_id, sent.to_account_id, sent.amount::DOUBLE AS amount,
    sent.datetime AS sent_at, min(arrived.datetime) AS confirmed_at
FROM transfer_legs sent
LEFT JOIN transfer_legs arrived ON arrived.direction = 'in'
    AND arrived.from_account_id = sent.from_account_id
    AND arrived.to_account_id = sent.to_account_id
    AND arrived.amount = sent.amount
    AND arrived.datetime BETWEEN sent.datetime AND sent.datetime + INTERVAL 72 HOUR
WHERE sent.direction = 'out'
GROUP BY ALL

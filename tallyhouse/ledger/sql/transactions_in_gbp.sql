-- uses: transactions, usable_rates
SELECT line_id, account_id, upper(t.currency) AS currency, amount::DOUBLE AS amount, rate_date,
    if(upper(t.currency) = 'GBP', 1, rate) AS gbp_per_unit,
    amount::DOUBLE * gbp_per_unit AS amount_gbp
FROM transactions t
ASOF LEFT JOIN usable_rates r ON r.currency = upper(t.currency) AND t.datetime::DATE >= r.rate_date

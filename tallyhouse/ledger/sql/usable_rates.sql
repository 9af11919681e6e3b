SELECT currency, rate_date, last(gbp_per_unit ORDER BY published_at, gbp_per_unit) AS rate
FROM fx_rates
WHERE isfinite(gbp_per_unit) AND gbp_per_unit > 0 AND currency <> 'GBP'
GROUP BY 1, 2

-- uses: exact_daily_balances
SELECT account_id, date, opening_balance::DOUBLE AS opening_balance,
    closing_balance::DOUBLE AS closing_balance, net_change::DOUBLE AS net_change, transaction_count,
    deposits::DOUBLE AS deposits, withdrawals::DOUBLE AS withdrawals, fees::DOUBLE AS fees
FROM exact_daily_balances

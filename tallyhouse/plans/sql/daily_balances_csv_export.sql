-- The export loses nothing.
-- uses: daily_balances
FROM daily_balances

-- The export loses nothing.
-- uses: pension_performance
FROM pension_performance

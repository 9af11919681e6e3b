-- uses: exact_repaired_ledger
SELECT * REPLACE (amount::DOUBLE AS amount, running_balance::DOUBLE AS running_balance)
FROM exact_repaired_ledger

-- The rows, span of days and control total of each published dataset, by account or holder.
-- uses: exact_daily_balances, exact_repaired_ledger, pension_performance, backfilled_cash_invested
WITH published (dataset, owner_id, day, control) AS (
    SELECT 'transactions', account_id, datetime::DATE, amount FROM transactions
    UNION ALL
    SELECT 'daily_balances', account_id, date, net_change::DECIMAL(28, 4) FROM exact_daily_balances
    UNION ALL
    SELECT 'repaired_ledger', account_id, datetime::DATE, amount FROM exact_repaired_ledger
    UNION ALL
    SELECT side || 's', holder_id, timestamp::DATE, value FROM pension_rows
    UNION ALL
    SELECT 'performance', holder_id, timestamp::DATE, cash_invested::DECIMAL(28, 2)
    FROM pension_performance
    UNION ALL
    SELECT 'backfill', holder_id, timestamp::DATE, cash_invested::DECIMAL(28, 2)
    FROM backfilled_cash_invested
)
SELECT dataset, owner_id, count(*) AS row_count, min(day) AS first_date, max(day) AS last_date,
    coalesce(sum(control), 0)::DOUBLE AS control_total
FROM published
GROUP BY 1, 2

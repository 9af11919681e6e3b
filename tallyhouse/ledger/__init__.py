"""Bank statements: transactions, daily balances, audits, dashboard tables and spending analysis."""

"""Models for ledger and pension data. Each is trained only on data available at the time."""

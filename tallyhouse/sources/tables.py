"""Explicit schemas for input tables that are also read as streams, which lack schema inference."""

STATEMENT_LINES_SCHEMA = (
    "line_id bigint, account_id bigint, statement_id bigint, loaded_at timestamp_ntz, "
    "date_time string, amount string, currency string, description string, "
    "running_balance string, txn_ref string, counterparty string, peer_account_id bigint, "
    "memo string"
)
ASSET_SNAPSHOTS_SCHEMA = (
    "row_id bigint, holder_id bigint, version_stamp string, platform string, time_text string, "
    "value_text string, token_amount string, entry_note string"
)
PENSION_CASHFLOWS_SCHEMA = (
    "row_id bigint, holder_id bigint, version_stamp string, platform string, time_text string, "
    "value_text string, entry_note string"
)

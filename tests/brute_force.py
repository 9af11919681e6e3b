"""Brute-force reference implementations for results that have no SQL definition."""

import csv
import io
import re
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np

from tallyhouse.functions.parsing import MISSING_TOKENS
from tests.support import run_reference_sql, read_input

REQUIRED_HEADERS = ["Date Time", "Amount", "Currency", "Description", "Running Balance"]
SHEET_TABLES = {
    "Balance Sheet": "asset_snapshots",
    "Pension Cashflows": "pension_cashflows",
}


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def select_columns(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def _to_snake_case(name: str | None) -> str:
    return (name or "").lower().replace(" ", "_")


def _get_cell(cells: list, index: int) -> str | None:
    return (
        cells[index]
        if index < len(cells) and cells[index] not in MISSING_TOKENS
        else None
    )


def parse_csv_rows(text: str) -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if row
    ]


def header_check(file: dict) -> dict:
    header = next(iter(parse_csv_rows(file["csv_text"])), [])
    missing = ", ".join(name for name in REQUIRED_HEADERS if name not in header)
    summary = {"column_count": len(header), "missing_columns": missing or None}
    return (
        select_columns(file, "file_id", "account_id")
        | summary
        | {"accepted": not missing}
    )


def parse_file_records(file: dict) -> list[dict]:
    if not header_check(file)["accepted"]:
        return []
    header, *rows = parse_csv_rows(file["csv_text"])
    return [
        {
            "file_id": file["file_id"],
            "record_no": record_no,
            "account_id": file["account_id"],
        }
        | {
            _to_snake_case(name): _get_cell(cells, header.index(name))
            for name in REQUIRED_HEADERS
        }
        for record_no, cells in enumerate(rows, 1)
    ]


def expected_header_checks(data_dir: str) -> list[dict]:
    return list(map(header_check, read_input(data_dir, "statement_files")))


def expected_file_records(data_dir: str) -> list[dict]:
    return [
        row
        for file in read_input(data_dir, "statement_files")
        for row in parse_file_records(file)
    ]


def parse_statement_time(text: str) -> datetime | None:
    match = re.fullmatch(
        r"(\d\d?)-(\d\d?)-(\d{4}) (\d\d?):(\d\d?):(\d\d?)\.(\d{1,6})", text, re.A
    )
    if not match or not 1678 <= int(match[3]) <= 2261:
        return None
    day, month, year, *time_parts = map(int, match.groups()[:6])
    try:
        return datetime(year, month, day, *time_parts, int(match[7].ljust(6, "0")))
    except ValueError:
        return None


def file_outcome(file: dict) -> dict:
    rows = parse_file_records(file)
    times = [parse_statement_time(row["date_time"]) for row in rows if row["date_time"]]
    status = "loaded" if header_check(file)["accepted"] else "missing_columns"
    if None in times:
        status, rows, times = "malformed_time", [], []
    return select_columns(file, "file_id", "account_id") | {
        "status": status,
        "records_loaded": len(rows),
        "first_datetime": min(times, default=None),
        "last_datetime": max(times, default=None),
    }


def expected_file_outcomes(data_dir: str) -> list[dict]:
    return list(map(file_outcome, read_input(data_dir, "statement_files")))


def expected_rejected_files(data_dir: str) -> list[dict]:
    rejected_files = []
    for file in read_input(data_dir, "statement_files"):
        reasons = [
            f"malformed time in record {row['record_no']}: {row['date_time']}"
            for row in parse_file_records(file)
            if row["date_time"] and not parse_statement_time(row["date_time"])
        ]
        if missing := header_check(file)["missing_columns"]:
            reasons.append(f"missing columns: {missing}")
        if reasons:
            outcome = select_columns(
                file_outcome(file), "file_id", "account_id", "status"
            )
            rejected_files.append(outcome | {"reason": reasons[0]})
    return rejected_files


def get_accepted_lines(data_dir: str, first_line_id: int = 0) -> list[dict]:
    """Return the accepted files' records as statement lines, with line IDs in file order."""
    files = sorted(
        read_input(data_dir, "statement_files"), key=lambda file: file["file_id"]
    )
    loaded_files = [file for file in files if file_outcome(file)["status"] == "loaded"]
    rows = [row for file in loaded_files for row in parse_file_records(file)]
    return [
        row | {"line_id": line_id} for line_id, row in enumerate(rows, first_line_id)
    ]


def expected_balances_from_files(data_dir: str) -> list[dict]:
    return run_reference_sql(
        "daily_balances", data_dir, statement_lines=get_accepted_lines(data_dir)
    )


def expected_balances_by_ledger(data_dir: str) -> list[dict]:
    """Compute daily balances per ledger, adding the default category prefix to descriptions."""
    default_prefixes = {
        "fee": "Bank Charges for",
        "transfer_in": "Received money",
        "transfer_out": "Sent money",
        "card": "Card transaction",
    }
    matchers = {
        "equals": str.__eq__,
        "prefix": str.startswith,
        "contains": str.__contains__,
    }
    rules = sorted(
        read_input(data_dir, "category_rules"), key=lambda rule: rule["rule_no"]
    )
    rules = [
        rule
        for rule in rules
        if rule["category"] in default_prefixes and rule["match_kind"] in matchers
    ]

    def add_category_prefix(text: str | None) -> str | None:
        for rule in rules if text else []:
            if matchers[rule["match_kind"]](text.strip(), rule["match_text"]):
                return f"{default_prefixes[rule['category']]} {text}"
        return text and f"other {text}"

    ledgers = defaultdict(list)
    for file in sorted(
        read_input(data_dir, "statement_files"), key=lambda file: file["file_id"]
    ):
        name_match = re.fullmatch(
            r"statement_[0-9]+_([A-Z]{3})_.*\.csv", file["file_name"], re.DOTALL
        )
        if name_match and file_outcome(file)["status"] == "loaded":
            rows = parse_file_records(file)
            times = [
                parse_statement_time(row["date_time"])
                for row in rows
                if row["date_time"]
            ]
            net_decreases = sum(
                (curr < prev) - (curr > prev) for prev, curr in pairwise(times)
            )
            ledgers[name_match[1]] += reversed(rows) if net_decreases > 0 else rows
    balances = []
    for currency, rows in ledgers.items():
        lines = [
            row
            | {
                "line_id": line_id,
                "description": add_category_prefix(row["description"]),
            }
            for line_id, row in enumerate(rows)
        ]
        ledger_balances = run_reference_sql(
            "daily_balances", data_dir, statement_lines=lines
        )
        balances += [
            select_columns(day, "account_id") | {"currency": currency} | day
            for day in ledger_balances
        ]
    return balances


def repaired_ledger(data_dir: str) -> list[dict]:
    dated_rows = [
        row for row in run_reference_sql("transactions", data_dir) if row["datetime"]
    ]
    repaired_rows = []
    for rows in group_rows(dated_rows, "account_id").values():
        rows.sort(key=lambda row: (row["datetime"], row["line_id"]))
        amounts, stated_balances = (
            [row[name] for row in rows] for name in ("amount", "running_balance")
        )
        stated_indices = [
            idx for idx, balance in enumerate(stated_balances) if balance is not None
        ]
        prev_balance = None
        for idx, row in enumerate(rows):
            prev_idx = max((i for i in stated_indices if i < idx), default=None)
            next_idx = min((i for i in stated_indices if i > idx), default=None)
            balance, balance_source = None, "missing"
            if stated_balances[idx] is not None:
                balance, balance_source = stated_balances[idx], "stated"
            elif prev_idx is not None and None not in (
                amounts_since := amounts[prev_idx + 1 : idx + 1]
            ):
                balance, balance_source = (
                    stated_balances[prev_idx] + sum(amounts_since),
                    "forward",
                )
            elif next_idx is not None and None not in (
                amounts_until := amounts[idx + 1 : next_idx + 1]
            ):
                balance, balance_source = (
                    stated_balances[next_idx] - sum(amounts_until),
                    "backward",
                )
            amount = row["amount"]
            amount_source = "missing" if row["amount"] is None else "stated"
            if amount is None and None not in (balance, prev_balance):
                amount = balance - prev_balance
                amount_source = "derived"
            repaired_values = {"amount": amount, "running_balance": balance}
            repaired_rows.append(
                select_columns(row, "line_id", "account_id", "datetime")
                | {
                    name: None if value is None else float(value)
                    for name, value in repaired_values.items()
                }
                | {"amount_source": amount_source, "balance_source": balance_source}
            )
            prev_balance = balance
    return repaired_rows


def expected_merged_transactions(data_dir: str) -> list[dict]:
    incoming = {
        row["line_id"]: row
        for row in get_accepted_lines(data_dir, first_line_id=10**12)
    }
    all_lines = read_input(data_dir, "statement_lines") + list(incoming.values())
    merged = []
    for row in run_reference_sql(
        "statement_cleanse", data_dir, statement_lines=all_lines
    ):
        source = ("stored", row.pop("line_id"), 0)
        if record := incoming.get(source[1]):
            source = ("inserted", record["file_id"], record["record_no"])
        merged.append(dict(zip(("origin", "source_id", "record_no"), source)) | row)
    return merged


def _get_balances_as_of(cutoff: datetime, data_dir: str) -> list[dict]:
    lines = [
        row
        for row in read_input(data_dir, "statement_lines")
        if row["loaded_at"] < cutoff
    ]
    return run_reference_sql("daily_balances", data_dir, statement_lines=lines)


def expected_balance_versions(data_dir: str) -> list[dict]:
    return [
        {"version": "20250101_000000", **row, "is_latest": False}
        for row in _get_balances_as_of(datetime(2025, 1, 1), data_dir)
    ] + [
        {"version": "20250801_000000", **row, "is_latest": True}
        for row in run_reference_sql("daily_balances", data_dir)
    ]


def expected_upserted_balances(data_dir: str) -> list[dict]:
    stored = group_rows(
        _get_balances_as_of(datetime(2025, 7, 1), data_dir), "account_id", "date"
    )
    balances = run_reference_sql("daily_balances", data_dir)
    for day in balances:
        existing = stored[day["account_id"], day["date"]]
        day["change"] = (
            "inserted"
            if not existing
            else "unchanged" if existing == [day] else "updated"
        )
    return balances


def expected_balances_by_currency(data_dir: str) -> list[dict]:
    valid_line_ids = {
        row["line_id"] for row in run_reference_sql("statement_cleanse", data_dir)
    }
    lines = [
        row
        | {
            "currency": (
                "unknown" if row["currency"] is None else row["currency"].upper()
            )
        }
        for row in read_input(data_dir, "statement_lines")
        if row["line_id"] in valid_line_ids
    ]
    return [
        {"account_id": day["account_id"], "currency": currency} | day
        for (currency,), rows in group_rows(lines, "currency").items()
        for day in run_reference_sql("daily_balances", data_dir, statement_lines=rows)
    ]


def _get_valid_workbook_records(data_dir: str) -> dict[str, list[dict]]:
    """Return the records of workbooks with valid headers and no malformed pension timestamps."""
    tables = {name: [] for name in SHEET_TABLES.values()}
    valid_sheet_counts = defaultdict(int)
    sheets = group_rows(
        read_input(data_dir, "worksheet_rows"), "holder_id", "sheet_name"
    )
    for (holder_id, sheet), rows in sheets.items():
        header = next((row["cells"] for row in rows if row["row_no"] == 1), [])
        names = [_to_snake_case(name) for name in header]
        has_duplicate_columns = any(name and names.count(name) > 1 for name in names)
        has_required_columns = "Platform" in header and {"timestamp", "value"} <= set(
            names
        )
        if sheet in SHEET_TABLES and has_required_columns and not has_duplicate_columns:
            valid_sheet_counts[holder_id] += 1
            tables[SHEET_TABLES[sheet]] += [
                {
                    "row_id": row["row_no"],
                    "holder_id": holder_id,
                    "version_stamp": "now",
                    "platform": _get_cell(row["cells"], names.index("platform")),
                    "time_text": _get_cell(row["cells"], names.index("timestamp")),
                    "value_text": _get_cell(row["cells"], names.index("value")),
                    "cells": {
                        name: _get_cell(row["cells"], idx)
                        for idx, name in enumerate(names)
                    },
                }
                for row in rows
                if row["row_no"] > 1
            ]
    for error in run_reference_sql("worksheet_parse_errors", data_dir, **tables):
        if error["field"] == "time_text":
            valid_sheet_counts[error["holder_id"]] = 0
    return {
        name: [row for row in rows if valid_sheet_counts[row["holder_id"]] == 2]
        for name, rows in tables.items()
    }


def expected_workbook_performance(data_dir: str) -> list[dict]:
    return run_reference_sql(
        "pension_performance", data_dir, **_get_valid_workbook_records(data_dir)
    )


def expected_exported_cells(data_dir: str) -> list[dict]:
    valid_records = _get_valid_workbook_records(data_dir)
    raw_cells = {
        (side, row["holder_id"], row["row_id"]): row["cells"]
        for side, rows in zip(("snapshot", "cashflow"), valid_records.values())
        for row in rows
    }
    exported = []
    for row in run_reference_sql("pension_cleanse", data_dir, **valid_records):
        excluded_columns = ["", "platform", "timestamp", "value"]
        excluded_columns += ["token_amount"] if row["side"] == "snapshot" else []
        cells = raw_cells[row["side"], row["holder_id"], row["row_id"]].items()
        extra_cells = [
            (name, cell)
            for name, cell in cells
            if cell is not None and name not in excluded_columns
        ]
        exported += [
            select_columns(row, "holder_id", "side")
            | {"row_no": row["row_id"], "column_name": name}
            | select_columns(row, "platform", "timestamp", "value")
            | {"cell": cell}
            for name, cell in extra_cells or [(None, None)]
        ]
    return exported


def expected_latest_published_series(data_dir: str) -> list[dict]:
    """Compute each run as a separate holder, then keep the latest run per holder and platform."""
    raw_tables = {name: read_input(data_dir, name) for name in SHEET_TABLES.values()}
    runs = sorted(
        group_rows(sum(raw_tables.values(), []), "holder_id", "version_stamp")
    )
    run_inputs = {name: [] for name in raw_tables}
    for name, rows in raw_tables.items():
        versions = group_rows(rows, "holder_id", "version_stamp")
        for run_idx, run in enumerate(runs):
            available_versions = [
                key for key in versions if key[0] == run[0] and key <= run
            ]
            if available_versions:
                run_inputs[name] += [
                    row | {"holder_id": run_idx}
                    for row in versions[max(available_versions)]
                ]
    published = [
        {
            "holder_id": runs[row["holder_id"]][0],
            **select_columns(row, "platform", "timestamp"),
        }
        | {
            "platform_slug": _to_snake_case(row["platform"]),
            "version": runs[row["holder_id"]][1],
        }
        | select_columns(row, "cash_invested", "pension_value", "imputed_pension_value")
        for row in run_reference_sql("pension_performance", data_dir, **run_inputs)
    ]
    pension_groups = group_rows(published, "holder_id", "platform").values()
    return [
        row
        for rows in pension_groups
        for row in max(group_rows(rows, "version").items())[1]
    ]


def expected_matched_legs(data_dir: str) -> list[dict]:
    legs, matches = run_reference_sql("transfer_legs", data_dir), {}
    sorted_legs = sorted(legs, key=lambda leg: (leg["datetime"], leg["line_id"]))
    for candidates in group_rows(
        sorted_legs, "from_account_id", "to_account_id", "amount"
    ).values():
        for out_leg in (leg for leg in candidates if leg["direction"] == "out"):
            for leg in candidates:
                in_window = (
                    timedelta(0)
                    <= leg["datetime"] - out_leg["datetime"]
                    <= timedelta(hours=72)
                )
                if (
                    leg["direction"] == "in"
                    and in_window
                    and leg["line_id"] not in matches
                ):
                    matches |= {
                        out_leg["line_id"]: leg["line_id"],
                        leg["line_id"]: out_leg["line_id"],
                    }
                    break
    return [
        select_columns(leg, "line_id", "direction", "from_account_id", "to_account_id")
        | {
            "amount": float(leg["amount"]),
            "matched_line_id": matches.get(leg["line_id"]),
        }
        for leg in legs
    ]


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def expected_name_suggestions(data_dir: str) -> list[dict]:
    latest_rows = [
        row for row in run_reference_sql("sheet_rows", data_dir) if row["is_latest"]
    ]
    known_platforms = [row["platform"] for row in read_input(data_dir, "platforms")]
    suggestions = []
    for (typed_name,), rows in group_rows(latest_rows, "platform").items():
        if typed_name is not None and typed_name not in known_platforms:
            distance, name = min(
                (
                    edit_distance(
                        typed_name.lower().strip(" "), name.lower().strip(" ")
                    ),
                    name,
                )
                for name in known_platforms
            )
            suggestions.append(
                {
                    "typed_name": typed_name,
                    "row_count": len(rows),
                    "holder_count": len({row["holder_id"] for row in rows}),
                    "suggestion": name if distance <= 2 else None,
                    "distance": distance if distance <= 2 else None,
                }
            )
    return suggestions


def annual_factor(
    amounts: list[float], ages_years: list[float], value: float
) -> float | None:
    def residual(factors: np.ndarray) -> np.ndarray:
        return factors[:, None] ** np.array(ages_years) @ np.array(amounts) - value

    low, high = 0.01, 10.0
    residual_low, residual_high = residual(np.array([low, high]))
    if residual_low * residual_high >= 0:
        return None
    for _ in range(3):
        grid = np.geomspace(low, high, 10_001)
        sign_change_idx = np.flatnonzero(residual(grid) * residual_low < 0)[0]
        low = grid[sign_change_idx - 1]
        high = grid[sign_change_idx]
    return float(high)


def expected_money_weighted_returns(data_dir: str) -> list[dict]:
    cashflows = group_rows(
        run_reference_sql("cashflows", data_dir), "holder_id", "platform"
    )
    valuations = group_rows(
        run_reference_sql("valuations", data_dir), "holder_id", "platform"
    )
    returns = []
    for pension_key, valuation_rows in valuations.items():
        valued_at, value = max(
            (row["timestamp"], float(row["value"])) for row in valuation_rows
        )
        flows = [row for row in cashflows[pension_key] if row["timestamp"] <= valued_at]
        if any(row["value"] and row["timestamp"] < valued_at for row in flows):
            amounts = [float(row["value"]) for row in flows]
            ages_years = [
                (valued_at - row["timestamp"]) / timedelta(days=365) for row in flows
            ]
            returns.append(
                select_columns(valuation_rows[0], "holder_id", "platform")
                | {
                    "valued_at": valued_at,
                    "pension_value": value,
                    "cashflow_count": len(flows),
                }
                | {"annual_factor": annual_factor(amounts, ages_years, value)}
            )
    return returns

"""Generate small input tables with many ties, duplicates, boundary values and malformed records.

All names, accounts, payments and corrupted text are synthetic test data. Values are sampled from
short lists so that they collide often. The data is skewed: one account and one holder have about
half the rows.
"""

import csv
import io
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

COLUMN_TYPES = {
    "cells": pa.list_(pa.string()),
    "gbp_per_unit": pa.float64(),
    "size_bytes": pa.int64(),
    "opened_on": pa.date32(),
    "rate_date": pa.date32(),
}
COLUMN_TYPES_BY_SUFFIX = {
    "_id": pa.int64(),
    "_no": pa.int64(),
    "_at": pa.timestamp("us"),
}

PLATFORMS = {
    "Alpha Fund": "pension",
    "Alpha Fund Plus": "pension",
    "alpha_fund": "pension",
    "Écu 60/40 & Co": "pension",
    "Unused Life": "pension",
    "Coin Jar": "cash",
    "Au": "metals",
}
PENSION_PLATFORMS = [
    name for name, asset_class in PLATFORMS.items() if asset_class == "pension"
]

# Timestamps cover DST transitions, a leap day, a year end and a date before the Unix epoch.
# Offsets cover the time thresholds used by the business rules.
BASE_TIMESTAMPS = [
    datetime(2024, 3, 31, 0, 55),
    datetime(2024, 10, 27, 0, 55),
    datetime(2024, 2, 29, 23, 50),
    datetime(2024, 12, 31, 23, 50),
    datetime(1969, 12, 31, 23, 55),
]
TIME_OFFSETS = [timedelta(0)] * 3 + [
    timedelta(microseconds=1),
    timedelta(minutes=5),
    timedelta(minutes=10),
    timedelta(minutes=10),
    timedelta(hours=72),
    timedelta(days=90),
]
AMOUNTS = [
    "5",
    "5.00",
    "0.5e1",
    " 5 ",
    "10",
    "10",
    "12.005",
    "12.015",
    "7.12345",
    "900",
    "0",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "held",
    "1,250.00",
    "(5.00)",
    "NaN",
    "12d",
    "1e14",
    "5\n",
    "\t5",
    "５",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "pending",
    "02-01-2025 09:00:00",
    "30-02-2024 09:00:00.0",
    "02-01-2025 24:00:00.0",
    "02-01-2025 23:59:60.0",
    "02-01-1677 09:00:00.0",
    "02-01-2025 09:00:00.0\n",
    "02-01-2025 09:00:00.1234567",
]
MERCHANTS = ["Corner Shop"] * 6 + [
    "CORNER  SHOP #12",
    " corner shop ",
    "Corner Shp",
    "Corner Sho",
    "Korner Shp",
    "Corner Shop #1 #2",
    "Café Été 食堂",
    "CAFÉ ÉTÉ 食😀",
    "abcdefg",
    "abcdefgh",
    " #5",
    "  ",
    None,
]
NOTES = [
    None,
    "",
    "N/A",
    "plain",
    ' a, "b" \\ ',
    "two\nlines",
    "two\r\nlines",
    "\\",
    '"',
]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    lines = _make_statement_lines(rng)
    return {
        "statement_lines": lines,
        "statement_files": _make_statement_files(rng, lines),
        "accounts": _make_accounts(),
        "spend_labels": _make_spend_labels(rng, lines),
        "worksheet_rows": _make_worksheet_rows(rng),
        "asset_snapshots": _make_sheet_versions(rng, valuations=True),
        "pension_cashflows": _make_sheet_versions(rng, valuations=False),
        "store_objects": _make_store_objects(rng),
        "platforms": [
            {"platform": name, "asset_class": asset_class}
            for name, asset_class in PLATFORMS.items()
        ],
        "category_rules": _make_category_rules(),
        "fx_rates": _make_fx_rates(rng),
        "line_reviews": _make_line_reviews(rng, lines),
    }


def write(
    folder: Path, rows_by_table: dict[str, list[dict]], empty: bool = False
) -> str:
    """Write each table as a Parquet file. If ``empty`` is true, write only the schema."""
    for name, rows in rows_by_table.items():
        schema = pa.schema(
            (
                column,
                COLUMN_TYPES.get(column)
                or COLUMN_TYPES_BY_SUFFIX.get(column[-3:], pa.string()),
            )
            for column in rows[0]
        )
        arrow_table = pa.Table.from_pylist([] if empty else rows, schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def _sample_edge_case(
    rng: Random, default, edge_cases: list, probability: float = 0.06
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + sum(
        rng.choices(TIME_OFFSETS, k=3), timedelta(0)
    )


def _make_statement_line(rng: Random, timestamp: datetime) -> dict:
    prefix, sign = rng.choice(
        [("Card transaction at", "-")] * 6
        + [("Card transaction refund from", "")]
        + [("Sent money to", "-"), ("Received money from", "")] * 3
        + [("Bank Charges for", "-"), ("sent money to", "-"), ("Cashback", "")]
    )
    description = f"{prefix} {rng.choice(['R1', 'R2', ''])}"
    description_edge_cases = [
        f"\xa0\t{description}\u3000",
        "GBP Assets service fee ",
        *NOTES,
    ]
    amount = rng.choice(AMOUNTS)
    time_format = rng.choice(["%d-%m-%Y %H:%M:%S.%f", "%-d-%-m-%Y %-H:%-M:%-S.%f"])
    return {
        "account_id": rng.choice([1, 1, 1, 1, 2, 2, 3, 4]),
        "date_time": _sample_edge_case(
            rng, timestamp.strftime(time_format), INVALID_TIMESTAMPS
        ),
        "amount": _sample_edge_case(
            rng, amount.replace(amount.strip(), sign + amount.strip()), INVALID_NUMBERS
        ),
        "currency": rng.choice(["GBP", "GBP", "gbp", "EUR", "usd", "XXX", None, ""]),
        "description": _sample_edge_case(
            rng, description, description_edge_cases, 0.15
        ),
        "running_balance": _sample_edge_case(
            rng, rng.choice("+-") + rng.choice(AMOUNTS), INVALID_NUMBERS
        ),
        "txn_ref": rng.choice(["R1", "R2", "r1", "", None]),
        "counterparty": rng.choice(
            PENSION_PLATFORMS if prefix == "Sent money to" else MERCHANTS
        ),
        "peer_account_id": rng.choice([1, 1, 2, 2, None]),
        "memo": None,
    }


def _make_statement_lines(rng: Random) -> list[dict]:
    lines = [_make_statement_line(rng, _random_timestamp(rng)) for _ in range(1200)]
    for account_id, interval_days in ((5, 7), (6, 31)):
        for occurrence in range(9):
            timestamp = datetime(2024, 5, 26) + timedelta(
                days=interval_days * occurrence + rng.choice([0, 0, 1])
            )
            amount = "-20" if occurrence < 5 else "-22.50"
            recurring_fields = {
                "account_id": account_id,
                "counterparty": "Gym",
                "amount": amount,
            }
            lines.append(_make_statement_line(rng, timestamp) | recurring_fields)
    for account_id in rng.sample(range(100, 160), 50):
        transfer_fields = {
            "account_id": account_id,
            "peer_account_id": account_id + 1,
            "amount": "-1",
        }
        lines.append(
            _make_statement_line(rng, _random_timestamp(rng))
            | transfer_fields
            | {"description": "Sent money"}
        )
    dedup_keys = ("account_id", "date_time", "amount", "description")
    for original in rng.choices(lines, k=300) + [lines[0]] * 40:
        lines.append(
            _make_statement_line(rng, BASE_TIMESTAMPS[0])
            | {name: original[name] for name in dedup_keys}
        )
    rng.shuffle(lines)
    return [
        {
            "line_id": line_id,
            "statement_id": rng.randrange(12),
            "loaded_at": datetime(2025, rng.choice([1, 7]), 1)
            - rng.choice(TIME_OFFSETS),
            **line,
        }
        for line_id, line in enumerate(lines, -3)
    ]


def _make_statement_files(rng: Random, lines: list[dict]) -> list[dict]:
    base_header = [
        "Date Time",
        "Amount",
        "Currency",
        "Description",
        "Running Balance",
        'Memo, "x"',
    ]
    csv_texts = [
        "",
        "\ufeff",
        "\r\n\n",
        ",".join(base_header[:5]),
        ",".join(base_header[:5]) + '\n,,\n""\n',
    ]
    for _ in range(40):
        header = rng.sample(base_header, len(base_header)) + rng.choice(
            [[], ["Amount"], [""]]
        )
        header[0] = _sample_edge_case(rng, header[0], ["amount", " Currency"], 0.15)
        buffer = io.StringIO()
        buffer.write(rng.choice(["", "", "\ufeff", "\ufeff\r\n"]))
        rows = [header]
        for _ in range(rng.randrange(12)):
            line = rng.choice(
                [rng.choice(lines), _make_statement_line(rng, _random_timestamp(rng))]
            )
            cells = [
                line.get(name.lower().replace(" ", "_"), "x\ny") for name in header[:6]
            ]
            rows.append(
                _sample_edge_case(
                    rng, cells, [cells[:3], [], [*cells, "7", "surplus"]], 0.3
                )
            )
        for row in rows:
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            line_terminator = rng.choice(["\n", "\r\n"])
            csv.writer(
                buffer, quoting=quoting, lineterminator=line_terminator
            ).writerow(row)
        csv_texts.append(buffer.getvalue())
    file_names = [
        "statement_7_GBP_.csv",
        "statement_8_EUR_a\n (1).csv",
        "statement_9_GBP_../x.csv",
    ] * 3
    file_names += [
        "../same name.csv",
        "statement_7_gbp_x.csv",
        "statement_7_GBP_x.csv\n",
    ]
    return [
        {
            "file_id": file_id,
            "account_id": 1 + len(csv_text) % 2,
            "file_name": file_names[file_id % len(file_names)],
            "uploaded_at": datetime(2025, 8, 1),
            "csv_text": csv_text,
        }
        for file_id, csv_text in enumerate(csv_texts + csv_texts[-4:], -2)
    ]


def _make_accounts() -> list[dict]:
    accounts = [
        (1, 1, "GBP"),
        (2, 1, "eur"),
        (3, 2, "XXX"),
        (5, 30, "USD"),
        (9, 3, "GBP"),
    ]
    return [
        {
            "account_id": account_id,
            "holder_id": holder_id,
            "account_kind": "personal",
            "currency": currency,
            "home_area": "North" if account_id % 2 else None,
            "opened_on": date(2020, 1, 1),
        }
        for account_id, holder_id, currency in accounts
    ]


def _make_spend_labels(rng: Random, lines: list[dict]) -> list[dict]:
    return [
        {
            "line_id": line["line_id"],
            "spend_category": rng.choice(["food", "fuel", "Zoo", None]),
            "tagged_at": datetime(2025, 7, rng.choice([1, 2])),
        }
        for line in rng.choices(lines, k=1500)
    ]


def _make_line_reviews(rng: Random, lines: list[dict]) -> list[dict]:
    """Generate reviews with duplicates, timestamp ties and withdrawn (null) verdicts.

    Only the most common merchant has a low dispute rate.
    """
    dispute_verdicts = ["charged_twice", "wrong_amount", "not_recognised", None]
    return [
        {
            "line_id": line["line_id"],
            "verdict": _sample_edge_case(
                rng,
                "genuine",
                dispute_verdicts,
                0.1 if line["counterparty"] == MERCHANTS[0] else 0.9,
            ),
            "reviewed_at": datetime(2025, 8, rng.randint(1, 2)),
        }
        for line in rng.choices(lines, k=len(lines))
    ]


def _make_sheet_row(rng: Random, valuations: bool, dirt: float) -> dict:
    monthly_timestamp = datetime(2024, rng.randint(1, 12), rng.choice([5, 6]))
    timestamp = _sample_edge_case(
        rng, monthly_timestamp, BASE_TIMESTAMPS[:4], 0.25
    ) + _sample_edge_case(rng, TIME_OFFSETS[0], TIME_OFFSETS, 0.2)
    date_format = rng.choice(["%d/%m/%Y", "%-d.%-m.%Y", " %d-%m-%Y", "%Y-%-m-%-d"])
    time_format = rng.choice(["", "", " %H:%M", " %-H:%-M:%-S "])
    invalid_timestamps = [
        "02/27/2025",
        "1/2/25",
        "1/2-2025",
        "1/2/2025 24:00",
        "1/2/2262",
        "\t1/2/2025",
    ]
    valuation_amounts = [
        f"£{rng.randint(900, 1300):,}.{rng.choice(['00', '005', '015'])}",
        "1000",
    ]
    cashflow_amounts = ["£5.00", "10", "£ 900", "12.005", "-£10", "£-900", "-5", "0"]
    value_edge_cases = [None, "", " ", "£", "tbc", "$5", "(5)", "n/a", "0", "0.5", "-3"]
    time_text = _sample_edge_case(
        rng, timestamp.strftime(date_format + time_format), [None, "", "  "], 0.03
    )
    platform_edge_cases = [
        None,
        "",
        "alpha fund",
        " Alpha Fnd",
        "Alpha Fundxyz",
        "A",
        "Ecu 60/40 & Co",
    ]
    return {
        "platform": _sample_edge_case(
            rng,
            rng.choice(
                [*PENSION_PLATFORMS[:4], *PENSION_PLATFORMS[:2], "Coin Jar", "Au"]
            ),
            platform_edge_cases,
        ),
        "time_text": _sample_edge_case(
            rng, time_text, [*invalid_timestamps, "N/A"], dirt
        ),
        "value_text": _sample_edge_case(
            rng,
            rng.choice(valuation_amounts if valuations else cashflow_amounts),
            value_edge_cases,
        ),
        **({"token_amount": rng.choice([None, "0.5"])} if valuations else {}),
        "entry_note": rng.choice(NOTES),
    }


def _make_sheet_versions(rng: Random, valuations: bool) -> list[dict]:
    rows = []
    for holder_id, num_rows in enumerate([200, 60, 30, 20, 12, 8, 5, 3, 2, 2, 1, 1], 1):
        row_pool = [
            _make_sheet_row(rng, valuations, dirt=0.04) for _ in range(num_rows)
        ]
        for day in rng.sample(range(1, 6), 3 if num_rows > 20 else rng.randrange(5)):
            version_key = {
                "holder_id": holder_id,
                "version_stamp": f"2025070{day}_120000",
            }
            rows += [version_key | row for row in rng.choices(row_pool, k=num_rows)]
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]


def _make_worksheet_rows(rng: Random) -> list[dict]:
    header_to_field = {
        "platform": "platform",
        "timestamp": "time_text",
        "value": "value_text",
    }
    rows = []
    for holder_id in range(1, 41):
        for sheet_name in ("Balance Sheet", "Pension Cashflows", "Budget"):
            header = ["Platform", rng.choice(["Timestamp", "TIMESTAMP"]), "Value"]
            header += rng.sample(
                ["Token Amount", "Entry Note", "", None, "Done (Y/N)"], 3
            )
            rng.shuffle(header)
            header[0] = _sample_edge_case(
                rng, header[0], ["platform", "Value ", "entry_note"], 0.12
            )
            sheet_rows = [header]
            for _ in range(rng.choice([0, 6, 12, 12])):
                row = _make_sheet_row(rng, sheet_name == "Balance Sheet", dirt=0.015)
                cells = [
                    row[header_to_field.get((name or "").lower(), "entry_note")]
                    for name in header
                ]
                sheet_rows.append(
                    _sample_edge_case(
                        rng, cells, [cells[:2], [], [*cells, "surplus"]], 0.15
                    )
                )
            sheet_key = {
                "holder_id": holder_id,
                "sheet_name": _sample_edge_case(rng, sheet_name, [sheet_name.lower()]),
            }
            numbered_rows = enumerate(sheet_rows, _sample_edge_case(rng, 1, [2], 0.03))
            rows += [
                {**sheet_key, "row_no": row_no, "cells": cells}
                for row_no, cells in numbered_rows
            ]
    return rows


def _make_store_objects(rng: Random) -> list[dict]:
    keys = set()
    for _ in range(500):
        start_date = date(2024, 1, 1) + timedelta(days=5 * rng.randrange(20))
        duration = timedelta(days=rng.choice([-1, 0, 4, 19]))
        end_date = _sample_edge_case(rng, start_date + duration, ["2024-02-30"])
        version_stamp = f"2024{rng.choice(['0330', '0331', '9999'])}_013000"
        dataset = rng.choice(["daily", "daily_x", "", "60/40", "é\n&", "statement_x"])
        file_stem = rng.choice(
            [f"{dataset}_{version_stamp}", f"statement_{rng.choice(['1_', '_', ''])}"]
        )
        file_stem += f"{start_date}_{end_date}" if file_stem.endswith("_") else ""
        suffix = _sample_edge_case(
            rng, ".csv", [".CSV", ".csv.tmp", ".csv\n", " (1).csv", "/"], 0.15
        )
        root = rng.choice(["dev/a/", "dev/a/", "dev/raw/", "prod/b/", "/", ""])
        layer = rng.choice(
            ["raw/", "raw/", "raw/", "cleansed/", "staging/", "Raw/", ""]
        )
        keys.add((rng.randint(1, 4), root + layer + file_stem + suffix))
    return [
        {
            "holder_id": holder_id,
            "object_key": object_key,
            "size_bytes": rng.randrange(1000),
            "modified_at": datetime(2024, 3, 31, 1, 30, 0, rng.choice([0, 5])),
        }
        for holder_id, object_key in sorted(keys)
    ]


def _make_category_rules() -> list[dict]:
    rules = [
        (50, "prefix", "Card transaction at R1", "shadowed"),
        (40, "prefix", "Card transaction at", "shops"),
        (45, "prefix", "Card transaction at", "shadowed"),
        (30, "contains", "R2", "second"),
        (-5, "equals", "Cashback", "rewards"),
        (2**40, "prefix", "Received money from", "income"),
        (10, "like", "%", "unknown kind"),
        (11, "contains", ".*", "pattern"),
        (12, "prefix", "Sent_money", "wildcard"),
        (13, "equals", "plain ", "padded"),
        (14, "contains", "\\", "backslash"),
        (60, "prefix", "Card transaction", "card"),
        (55, "contains", "refund", "transfer_in"),
        (61, "contains", " money", "transfer_out"),
        (62, "equals", "Cashback", "fee"),
    ]
    return [
        dict(zip(("rule_no", "match_kind", "match_text", "category"), rule))
        for rule in rules
    ]


def _make_fx_rates(rng: Random) -> list[dict]:
    invalid_rates = [None, 0.0, -1.0, float("nan"), float("inf")]
    return [
        {
            "rate_date": rng.choice(BASE_TIMESTAMPS[:2]).date()
            + timedelta(days=rng.randrange(5)),
            "currency": rng.choice(["EUR", "USD", "usd", "GBP"]),
            "gbp_per_unit": _sample_edge_case(
                rng, rng.uniform(0.5, 1.5), invalid_rates, 0.3
            ),
            "published_at": datetime(2025, 1, rng.choice([1, 2])),
        }
        for _ in range(90)
    ]

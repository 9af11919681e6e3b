"""Example-based and property-based tests for column expressions. All inputs are synthetic."""

import csv as python_csv
import io
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import csv, dates, money, parsing, rules, text
from tests.support import table


def assert_cases(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    df = table(spark, f"value {input_type}", [(value,) for value in cases])
    results = [row[0] for row in df.select(column_fn(F.col("value"))).collect()]
    assert dict(zip(cases, results)) == cases


def test_parses_statement_timestamps(spark):
    valid = {
        "02-01-2025 12:30:00.250125": datetime(2025, 1, 2, 12, 30, 0, 250125),
        "2-1-2025 9:0:0.25": datetime(2025, 1, 2, 9, 0, 0, 250000),
        "31-03-2024 01:30:00.0": datetime(2024, 3, 31, 1, 30),
        "1-1-1678 0:0:0.0": datetime(1678, 1, 1),
        "31-12-2261 23:59:59.9": datetime(2261, 12, 31, 23, 59, 59, 900000),
    }
    invalid = [
        None,
        "",
        "02-01-2025 09:00:00",
        " 02-01-2025 09:00:00.0",
        "02-01-2025 09:00:00.0Z",
        "29-02-2025 09:00:00.0",
        "02-01-2025 24:00:00.0",
        "02-01-2025 23:59:60.0",
        "31-12-1677 09:00:00.0",
        "01-01-2262 09:00:00.0",
        "2025-01-02 09:00:00.0",
    ]
    assert_cases(spark, parsing.statement_time, valid | dict.fromkeys(invalid))


def test_parses_worksheet_timestamps(spark):
    valid = {
        "3/5/2024": datetime(2024, 5, 3),
        " 15.06.2023 15:08 ": datetime(2023, 6, 15, 15, 8),
        "06-05-2025 20:16:56": datetime(2025, 5, 6, 20, 16, 56),
        "2023-9-30": datetime(2023, 9, 30),
    }
    invalid = [
        None,
        " ",
        "02/27/2025",
        "3/5-2024",
        "2024/05/03",
        "3/5/24",
        "3/5/2024 9",
        "2024",
    ]
    assert_cases(spark, parsing.worksheet_time, valid | dict.fromkeys(invalid))


def test_parses_numbers(spark):
    valid = {
        " -25.5 ": "-25.5",
        "+.5": "0.5",
        "5.": "5",
        "1.2E+3": "1200",
        "0.00005": "0.0001",
        "-5e-5": "-0.0001",
        "0e99": "0",
        "0" * 60 + "1." + "4" * 60: "1.4444",
        "1" + "0" * 60 + "e-59": "10",
        "1e-999999999999": "0",
        "99999999999999.99994": "99999999999999.9999",
    }
    invalid = [
        None,
        ".",
        "1,000",
        "£5",
        "(5)",
        "NaN",
        "12d",
        "1e",
        "1e999",
        "99999999999999.99995",
    ]
    cases = {raw: Decimal(value) for raw, value in valid.items()}
    assert_cases(spark, parsing.number, cases | dict.fromkeys(invalid))


def test_parses_currency_amounts(spark):
    cases = {
        "-£5": -5,
        "£-1,000": -1000,
        "£ 1,500.00": 1500,
        "$5": None,
        "(5)": None,
        "£": None,
    }
    assert_cases(spark, parsing.currency_amount, cases)
    assert_cases(
        spark, lambda value: parsing.currency_amount(value, "$€"), {"$5": 5, "£5": None}
    )


def test_default_categorization_rules(spark):
    cases = {
        "\xa0GBP Assets service fee\t": "fee",
        "GBP Assets service fees": "other",
        "Bank Charges for T1": "fee",
        " Received money": "transfer_in",
        "Sent money to X": "transfer_out",
        "sent money to X": "other",
        "Card transaction refund": "card",
        None: "other",
    }
    assert_cases(spark, lambda value: rules.categorize(text.strip(value)), cases)


def test_text_normalization(spark):
    merchants = {
        " CAFÉ  ÉTÉ #12 ": "café été",
        "a #1 #2": "a #1",
        " #5": "#5",
        "a#1": "a#1",
    }
    assert_cases(spark, text.merchant_name, merchants | {"  ": None, None: None})
    assert_cases(
        spark,
        text.opening_words,
        {"\ta\xa0\nB c": "a B", " one ": "one", " ": "", None: ""},
    )
    assert_cases(spark, text.slug, {"Écu 60/40 & Co ": "écu_60/40_&_co_"})


def test_half_even_rounding_and_label_formatting(spark):
    rounding_cases = {
        "1.005": "1.00",
        "1.015": "1.02",
        "-2.125": "-2.12",
        "1.0051": "1.01",
    }
    assert_cases(
        spark,
        money.to_pence,
        {Decimal(k): Decimal(v) for k, v in rounding_cases.items()},
        money.MONEY_TYPE,
    )
    label_cases = {
        Decimal("1234.5"): "£1,234.50",
        -15: "£-15.00",
        0: "£0.00",
        None: None,
    }
    assert_cases(spark, money.money_label, label_cases, money.ROUNDED_MONEY_TYPE)
    assert_cases(
        spark, money.percentage_label, {1313.33: "1313.33%", None: None}, "double"
    )


def test_exact_ratio_key_orders_ratios_beyond_double_precision(spark):
    pairs = [
        (10**13 + 1, 10**13),
        (10**13 + 2, 10**13 + 1),
        (-1, 3),
        (1, 3),
        (2, 6),
        (-7, 2),
    ]
    df = table(spark, f"part {money.MONEY_TYPE}, whole {money.MONEY_TYPE}", pairs)
    sort_key = money.exact_ratio_key(F.col("part"), F.col("whole"))
    keys = [tuple(row[0]) for row in df.select(sort_key).collect()]
    exact_ratios = [Fraction(*pair) for pair in pairs]
    assert [sorted(keys).index(key) for key in keys] == [
        sorted(exact_ratios).index(x) for x in exact_ratios
    ]


def test_date_functions(spark):
    in_dst_gap = datetime(2024, 3, 31, 1, 30, 0, 5)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 1)
    epoch_micros = {in_dst_gap: 1711848600000005, before_epoch: -999999}
    assert_cases(spark, dates.micros, epoch_micros, "timestamp_ntz")
    tax_years = {datetime(2024, 4, 5, 23, 59): 2023, datetime(2024, 4, 6): 2024}
    assert_cases(spark, dates.tax_year, tax_years, "timestamp_ntz")
    assert_cases(spark, dates.weekday_name, {date(2025, 1, 2): "Thursday"}, "date")


def split_csv(value):
    return F.transform(
        csv.records(value),
        lambda row: F.transform(csv.split_raw_fields(row), csv.unquote),
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@given(st.lists(st.lists(st.text('aé,"\r\n \\#'), min_size=1, max_size=5), max_size=20))
@settings(max_examples=25, deadline=None, derandomize=True, database=None)
def test_csv_splitting_round_trips_csv_writer_output(spark, line_end, rows):
    buffer = io.StringIO()
    python_csv.writer(buffer, lineterminator=line_end).writerows(rows)
    assert_cases(spark, split_csv, {buffer.getvalue(): rows})


def test_csv_splitting_handles_unescaped_quotes_and_long_fields(spark):
    long_text = 'say ""a"", b\n' * 50_000
    cases = {
        '12" pizza,x\n\n9" pizza,y': [['12" pizza', "x"], ['9" pizza', "y"]],
        f'"{long_text}",z': [[long_text.replace('""', '"'), "z"]],
    }
    assert_cases(spark, split_csv, cases)

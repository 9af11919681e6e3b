"""Tests for reading, converting and exporting CSV files. All file contents are synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DialectError, MalformedDataError, UnencodableTextError
from tallyhouse.functions.csv import parse_record
from tallyhouse.plans import conversion
from tallyhouse.sources import csv_files, workbooks
from tallyhouse.sources.csv_files import (
    PIECE_BYTES_SETTING,
    RECORD_BYTES_SETTING,
    CsvFiles,
)
from tallyhouse.sources.csv_tables import read_csv, write_csv
from tallyhouse.sources.dialects import Dialect
from tallyhouse.sources.files import Listing
from tests.support import (
    get_physical_plan,
    save_files,
    settings,
    table,
    to_sorted_tuples,
)

WESTERN_ENCODINGS = ("UTF-8", "windows-1252")


def random_rows(rng: Random, alphabet: str) -> list[list[str]]:
    def random_cell() -> str:
        return "".join(rng.choices(alphabet, k=rng.choice([0, 1, 3, 40])))

    return [
        [random_cell() for _ in range(rng.randrange(5))]
        for _ in range(rng.randint(1, 12))
    ]


def to_csv_text(rows: list[list[str]], separator: str, line_end: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator=line_end).writerows(rows)
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("piece_bytes", "separator", "named", "written", "letters"),
    [
        (1, ",", "UTF-8", "utf-8-sig", "é🙂"),
        (1 << 20, "|", "UTF-8", "utf-8", "é🙂"),
        (16, ";", "windows-1252", "cp1252", "£€"),
        # When adjacent, U+0A00 and U+0100 contain the bytes of a line feed in either byte order.
        (7, "\t", "UTF-16", "utf-16", "\u0a00\u0100🙂"),
        (30, ",", "UTF-16", "utf-16-be", "\u0a00\u0100🙂"),
    ],
)
def test_csv_writer_output_round_trips_at_any_split_size(
    spark, tmp_path, piece_bytes, separator, named, written, letters
):
    rng = Random(piece_bytes)
    keep_empty = separator in ";|"
    alphabet = f'a{letters}{separator},""\r\n\n \\'
    files = {f"{n}.csv": random_rows(rng, alphabet) for n in range(40)}
    for name, rows in files.items():
        line_end = rng.choice(["\n", "\r\n"])
        text = to_csv_text(rows, separator, line_end)
        if rows[-1] and rng.random() < 0.5:
            text = text.removesuffix(line_end)
        (tmp_path / name).write_bytes(text.encode(written))
    with settings(spark, {PIECE_BYTES_SETTING: str(piece_bytes)}):
        listing = Listing.of_folder(spark, str(tmp_path))
        scan = CsvFiles.scan(listing, Dialect(separator, named), keep_empty)

    expected = sorted(
        (name, record_no, row or [""])
        for name, rows in files.items()
        for record_no, row in enumerate(rows if keep_empty else filter(None, rows))
    )
    records_df = scan.records().withColumn(
        "record", parse_record(F.col("record"), separator)
    )
    assert to_sorted_tuples(records_df) == expected
    headers_df = scan.files.select(
        "file_name", parse_record(F.col("header"), separator).alias("header")
    )
    assert to_sorted_tuples(headers_df.dropna()) == [
        (name, row) for name, record_no, row in expected if record_no == 0
    ]


@pytest.mark.parametrize("piece_bytes", [3, 50])
def test_error_in_any_split_rejects_entire_file_without_affecting_others(
    spark, tmp_path, piece_bytes
):
    valid_csv = b"a,b\n" * 30
    files = {
        ".hidden": valid_csv,
        "_empty": b"",
        "late/pound": valid_csv + "£".encode("cp1252"),
        "late/undefined": "é".encode() + valid_csv + b"\x81",
        "long line": valid_csv + b"x" * 400,
        "long quotation": valid_csv + b'"' + b"x\n" * 200 + b'"',
        "open quote": valid_csv + b'c,"d\n' + valid_csv * 9,
        "stray quote": b'12" pizza\n' + valid_csv,
        "then grown": valid_csv,
    }
    listing = Listing.of_folder(spark, save_files(tmp_path, files))
    (tmp_path / "then grown").write_bytes(valid_csv * 2)
    with settings(
        spark, {PIECE_BYTES_SETTING: str(piece_bytes), RECORD_BYTES_SETTING: "200"}
    ):
        scan = CsvFiles.scan(listing, Dialect(",", WESTERN_ENCODINGS))
    oversized_error = "oversized_record", "a record is longer than 200 bytes"
    decode_error = "byte 122 is not valid UTF-8; byte 122 is not valid windows-1252"
    assert to_sorted_tuples(
        scan.files.dropna(subset="fault"), "file_name", "fault", "reason"
    ) == [
        ("_empty", "empty", "the file has no bytes"),
        ("late/undefined", "undecodable", decode_error),
        ("long line", *oversized_error),
        ("long quotation", *oversized_error),
        ("open quote", "unclosed_quote", "a quoted field is never closed"),
        ("then grown", "unreadable", "the file changed after it was listed"),
    ]
    assert to_sorted_tuples(
        scan.records(carried=["encoding"]).groupBy("file_name", "encoding").count()
    ) == [
        (".hidden", "UTF-8", 30),
        ("late/pound", "windows-1252", 31),
        ("stray quote", "UTF-8", 31),
    ]


def test_large_file_is_split_across_partitions(spark, tmp_path):
    text = "".join(
        f'{number},"{"x" * 100}\n{"y" * 100}"\n' for number in range(200_000)
    )
    listing = Listing.of_folder(spark, save_files(tmp_path, {"large.csv": text}))
    records_df = (
        CsvFiles.scan(listing).records().withColumn("task", F.spark_partition_id())
    )
    record_no_matches = F.substring_index("record", ",", 1).cast("long") == F.col(
        "record_no"
    )
    partition_counts = [
        n
        for _, n in to_sorted_tuples(
            records_df.groupBy("task").agg(F.count_if(record_no_matches).alias("n"))
        )
    ]
    assert sum(partition_counts) == 200_000 and len(partition_counts) > 1


def test_windows_1252_sheet_is_rejected_unless_encoding_is_configured(spark, tmp_path):
    sheet = "Platform;Value\r\nA;£1,500.00\r\n"
    files = {
        "1/Balance Sheet.csv": sheet.encode("cp1252"),
        "2/Balance Sheet.csv": sheet,
    }
    folder = save_files(tmp_path, files | {"2/Notes.csv": ""})

    def read_workbooks(encodings) -> tuple[list, list]:
        rows_df, files_df = workbooks.read_exported_workbooks(
            spark, folder, Dialect(";", encodings)
        )
        data_rows = to_sorted_tuples(
            rows_df.where(F.col("row_no") == 2), "holder_id", "cells"
        )
        return data_rows, to_sorted_tuples(
            files_df.select("file_name", "reason").dropna()
        )

    cells = ["A", "£1,500.00"]
    empty_file_error = ("2/Notes.csv", "the file has no bytes")
    assert read_workbooks(WESTERN_ENCODINGS) == (
        [(1, cells), (2, cells)],
        [empty_file_error],
    )
    decode_error = "1/Balance Sheet.csv", "byte 18 is not valid UTF-8"
    assert read_workbooks("UTF-8") == ([(2, cells)], [decode_error, empty_file_error])


def test_conversion_preserves_all_fields_across_part_files(tmp_path, lake, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PART", 2)
    rows = [
        ["A", "B"],
        ["", ""],
        [" £5\t", "N/A", 'x"y'],
        ["A", "B"],
        ["", "two\r\nlines"],
    ]
    files = {
        "7/sheet.csv": to_csv_text(rows, ";", "\r\n").encode("cp1252"),
        "mark.csv": '"\ufeff食堂"',
        "bad.csv": b"\x81",
    }
    exports_layer = lake.layer("pensions", "exports")
    folder = save_files(tmp_path / "in", files)
    version = conversion.convert(
        folder, exports_layer, Dialect(";", WESTERN_ENCODINGS), Dialect("\t", "UTF-16")
    )

    non_empty_rows = [row for row in rows if any(row)]
    part_files = sorted(
        Path(version.path(conversion.CONVERTED_FILES), "7/sheet.csv").iterdir()
    )
    text = "".join(part.read_bytes().decode("utf-16") for part in part_files)
    assert (
        len(part_files) == 3
        and list(csv.reader(io.StringIO(text, ""), delimiter="\t")) == non_empty_rows
    )
    assert to_sorted_tuples(
        conversion.read_rejected_files(version), "file_name", "fault"
    ) == [("bad.csv", "undecodable")]
    assert to_sorted_tuples(
        conversion.read_cells(exports_layer.latest(conversion.CONVERTED_FILES))
    ) == [
        ("7/sheet.csv", record_no, column_no, "windows-1252", cell)
        for record_no, row in enumerate(non_empty_rows, 1)
        for column_no, cell in enumerate(row, 1)
        if cell
    ] + [
        ("mark.csv", 1, 1, "UTF-8", "\ufeff食堂")
    ]

    with pytest.raises(
        UnencodableTextError, match=r"windows-1252 has no character for U\+FEFF"
    ):
        conversion.convert(
            folder,
            exports_layer,
            Dialect(";", WESTERN_ENCODINGS),
            Dialect(",", "windows-1252"),
        )
    assert exports_layer.stamps() == [version.stamp]


@pytest.mark.parametrize(
    "dialect", [Dialect(";", "windows-1252"), Dialect("\t", "UTF-16")]
)
def test_typed_tables_round_trip_in_non_default_dialects(spark, tmp_path, dialect):
    schema = "note string, day date, amount decimal(18,4)"
    rows = [
        (' £5; "é"\t\r\n€', date(2025, 1, 2), Decimal("-1.2345")),
        (None, None, None),
    ]
    df = table(spark, schema, rows).coalesce(1)
    folder = tmp_path / "out"
    write_csv(df, str(folder), dialect)
    (file,) = folder.glob("*.csv")
    assert (
        file.read_bytes()
        .decode(dialect.encoding)
        .startswith(f"note{dialect.separator}day")
    )
    assert to_sorted_tuples(
        read_csv(spark, str(folder), schema, dialect)
    ) == to_sorted_tuples(df)
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"
    with pytest.raises(MalformedDataError, match="is not valid UTF-8"):
        read_csv(spark, str(folder), schema, Dialect(dialect.separator))
    with pytest.raises(MalformedDataError, match="the header is not"):
        read_csv(spark, str(folder), "note string", dialect)


def test_export_raises_on_unencodable_characters(spark, tmp_path):
    cp1252_dialect = Dialect(encodings="windows-1252")
    df = table(spark, "note string", [("£5",), ("at the 食堂",)]).repartition(2)
    with pytest.raises(UnencodableTextError, match=r"U\+98DF"):
        write_csv(df, str(tmp_path / "out"), cp1252_dialect)
    with pytest.raises(UnencodableTextError, match="cannot express"):
        write_csv(df.limit(0).toDF("食堂"), str(tmp_path / "out"), cp1252_dialect)
    assert not list(tmp_path.glob("out/*.csv"))


@pytest.mark.parametrize(
    ("separator", "encodings"),
    [
        ('"', "UTF-8"),
        (",,", "UTF-8"),
        ("d", "UTF-8"),
        (",", "klingon"),
        (",", ()),
        ("€", "ascii"),
    ],
)
def test_invalid_dialect_is_rejected(separator, encodings):
    with pytest.raises(DialectError):
        Dialect(separator, encodings)


def test_small_files_are_combined_into_one_record_batch(tmp_path):
    file_names = [f"{number}.csv" for number in range(50)]
    save_files(tmp_path, dict.fromkeys(file_names, "a\nb\n"))
    whole_file_split = {"encoding": "UTF-8", "start": 0, "stop": 4, "in_quotes": False}
    splits = pa.RecordBatch.from_pylist(
        [
            whole_file_split
            | {"own": name, "file_name": name, "first_no": 3, "n_records": 2}
            for name in file_names
        ]
    )
    parser = csv_files._RecordParser(",", keep_empty=False)
    (batch,) = csv_files._read_splits(iter([splits]), tmp_path.as_uri(), parser)
    assert list(zip(*batch.to_pydict().values())) == [
        (name, *record) for name in file_names for record in enumerate("ab", 3)
    ]


def test_read_cells_evaluates_labels_once_per_file(lake, tmp_path):
    folder = save_files(tmp_path / "in", {"a.csv": "1,2\n", "b.csv": "3\n"})
    version = conversion.convert(folder, lake.layer("sheets", "exports"))
    labelled_df = conversion.read_cells(version, title=F.upper("file_name"))
    plan = get_physical_plan(labelled_df)
    assert plan.index("MapInArrow") < plan.index("upper(")
    assert to_sorted_tuples(labelled_df, "title", "cell") == [
        ("A.CSV", "1"),
        ("A.CSV", "2"),
        ("B.CSV", "3"),
    ]

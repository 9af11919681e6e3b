"""Test helpers for building small DataFrames, running reference SQL and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.definitions import build_definition_sql


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def records(df: DataFrame) -> list[dict]:
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    cast_df = df.withColumns(
        {name: df[name].cast("double") for name in decimal_columns}
    )
    return cast_df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = [tuple(row.values()) for row in records(df.select(*columns or ["*"]))]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def save_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files to relative paths under ``folder`` and return its path. Text is UTF-8 encoded."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_input(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_reference_sql(name: str, data_dir: str, **overrides: list[dict]) -> list[dict]:
    """Run a SQL definition in DuckDB over ``data_dir``, optionally overriding some tables' rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in overrides:
                arrow_table = pa.Table.from_pylist(
                    overrides[file.stem], pq.read_schema(file)
                )
                connection.register(file.stem, arrow_table)
            else:
                connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(build_definition_sql(name)).to_arrow_table().to_pylist()


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point error."""

    def sort_rows(rows: list[dict]) -> list[dict]:
        float_columns = {
            name for row in expected for name in row if isinstance(row[name], float)
        }
        sort_columns = (
            sorted(expected[0], key=float_columns.__contains__) if expected else []
        )
        return sorted(
            rows,
            key=lambda row: [(row[name] is None, row[name]) for name in sort_columns],
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
        return left == right

    actual = records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(observer: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call ``observer`` with each DataFrame any thread writes as Parquet or CSV in the block."""

    def wrap_write(write):
        def wrapper(writer, *args, **options):
            observer(writer._df)
            return write(writer, *args, **options)

        return wrapper

    patched_methods = {
        name: wrap_write(getattr(DataFrameWriter, name)) for name in ("parquet", "csv")
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        yield


def fail_once(
    monkeypatch, target: object, name: str, when=lambda *args, **kwargs: True
) -> None:
    """Make the first matching call to ``target.name`` raise, simulating an interrupted job."""
    original = getattr(target, name)

    def wrapper(*args, **kwargs):
        if when(*args, **kwargs):
            monkeypatch.setattr(target, name, original)
            raise InterruptedError("stopped for the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)

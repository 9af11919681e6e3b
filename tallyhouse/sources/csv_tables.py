"""Read and write typed CSV tables with headers, for exchange with spreadsheets and other tools.

Quotes are escaped by doubling, as is conventional. Surrounding whitespace and microseconds, which
Spark drops by default, are preserved. Spark also silently replaces characters that are invalid in
an encoding; here they raise an error on both read and write.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyhouse.errors import MalformedDataError, UnencodableTextError
from tallyhouse.functions import csv
from tallyhouse.functions.parsing import null_if_missing
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.dialects import COMMA_UTF8, Dialect, reporting_unencodable_text
from tallyhouse.sources.files import Listing

_DEFAULT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_JAVA_CHARSETS_SETTING = "spark.sql.legacy.javaCharsets"

# Keep each file within the row limit of spreadsheet applications.
ROWS_PER_FILE = 1_000_000


def write_csv(
    rows: DataFrame,
    folder: str,
    dialect: Dialect = COMMA_UTF8,
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write a DataFrame as CSV to a new directory, passing ``options`` to Spark's writer.

    If any header or string value cannot be encoded, the write fails and commits no files.
    """
    headers = [name for name in rows.columns if name not in partition_by]
    try:
        "".join(headers).encode(dialect.encoding)
    except UnicodeEncodeError:
        raise UnencodableTextError(
            f"{dialect.encoding} cannot express {headers}"
        ) from None
    string_columns = [name for name in _get_string_columns(rows) if name in headers]
    validated_df = rows.withColumns(
        {name: dialect.encodable(F.col(f"`{name}`")) for name in string_columns}
    )
    writer = validated_df.write.partitionBy(*partition_by).option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    encoding = "UTF-8" if dialect.prefers_utf8 else dialect.encoding
    dialect_options = {"sep": dialect.separator, "encoding": encoding}
    with _allow_java_charsets(rows.sparkSession, dialect), reporting_unencodable_text():
        writer.options(**_DEFAULT_CSV_OPTIONS | dialect_options | options).csv(folder)


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    dialect: Dialect | None = None,
    **options,
) -> DataFrame:
    """Read CSV files with an explicit schema, converting missing-value tokens to null.

    A header or type mismatch fails the read. With a ``dialect``, every file is first validated in
    full against the dialect's encodings. Without one, the files are assumed to be UTF-8 (the
    ``write_csv`` default) and are read by Spark's CSV reader with the given ``options``.
    """
    if dialect is None:
        strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
        reader = spark.read.schema(schema).options(
            **_DEFAULT_CSV_OPTIONS | strict_options | options
        )
        df = reader.csv(folder, recursiveFileLookup=True)
    elif options:
        raise ValueError("give either a dialect or options for Spark's reader")
    else:
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        df = _read_validated_csv(spark, folder, parsed_schema, dialect)
    return df.withColumns(
        {name: null_if_missing(F.col(f"`{name}`")) for name in _get_string_columns(df)}
    )


def _read_validated_csv(
    spark: SparkSession, folder: str, schema: StructType, dialect: Dialect
) -> DataFrame:
    is_hidden_file = F.col("file_name").rlike(r"(\A|/)[._]")
    csv_files = CsvFiles.scan(
        Listing.of_folder(spark, folder).where(~is_hidden_file), dialect
    )
    has_header_mismatch = csv.parse_record(F.col("header"), dialect.separator) != F.lit(
        schema.names
    )
    error_message = F.coalesce(
        "reason", F.when(has_header_mismatch, f"the header is not {schema.names}")
    )
    errors_df = csv_files.files.where(F.col("size") > 0).select(
        "file_name", error_message.alias("problem")
    )
    if first_error := errors_df.dropna().first():
        raise MalformedDataError(
            f"cannot read {folder}/{first_error.file_name}: {first_error.problem}"
        )
    records_df = csv_files.records().where(F.col("record_no") > 0)
    cells_df = records_df.select(
        csv.parse_record(F.col("record"), dialect.separator).alias("cells")
    )
    raw_cols = [
        F.nullif(F.get("cells", index), F.lit("")) for index in range(len(schema))
    ]
    return cells_df.select(
        [
            col.cast(field.dataType).alias(field.name)
            for col, field in zip(raw_cols, schema)
        ]
    )


def _get_string_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


@contextmanager
def _allow_java_charsets(spark: SparkSession, dialect: Dialect) -> Iterator[None]:
    """Temporarily enable encodings such as Windows-1252, which Spark rejects by default."""
    if dialect.prefers_utf8:
        yield
        return
    previous_value = spark.conf.get(_JAVA_CHARSETS_SETTING)
    spark.conf.set(_JAVA_CHARSETS_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_JAVA_CHARSETS_SETTING, previous_value)

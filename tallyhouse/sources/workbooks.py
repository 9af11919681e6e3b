"""Read workbooks that were exported as one CSV file per sheet."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import csv
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.dialects import COMMA_UTF8, Dialect
from tallyhouse.sources.files import Listing

# Each sheet has exactly one valid path, so a misplaced copy cannot duplicate a holder's cashflows.
_SHEET_FILE_PATTERN = r"\A(0|-?[1-9]\d*)/([^/]+)\.csv\z"


class ExportedWorkbooks(NamedTuple):
    """The ``rows`` of all readable sheets, and one status row per file in ``files``.

    ``files`` has ``file_name``, ``holder_id``, ``sheet_name``, ``encoding`` and ``n_rows``. Files
    that were not read also have a ``fault`` (``misnamed`` or a ``CsvFiles`` fault) and a ``reason``.
    """

    rows: DataFrame
    files: DataFrame


def read_exported_workbooks(
    spark: SparkSession, folder: str, dialect: Dialect = COMMA_UTF8
) -> ExportedWorkbooks:
    """Read ``<folder>/<holder_id>/<sheet name>.csv`` files of any size as worksheet rows.

    The columns are ``holder_id``, ``sheet_name``, ``row_no`` (1 is the header) and ``cells``, so
    sheets with different headers share one schema. Blank rows are kept so that ``row_no`` matches
    the row number in the holder's spreadsheet.
    """
    holder_id = F.regexp_extract("file_name", _SHEET_FILE_PATTERN, 1).try_cast("long")
    key_columns = {
        "holder_id": holder_id,
        "sheet_name": F.regexp_extract("file_name", _SHEET_FILE_PATTERN, 2),
    }
    listing = Listing.of_folder(spark, folder)
    csv_files = CsvFiles.scan(
        listing.where(holder_id.isNotNull()), dialect, keep_empty=True
    )
    sheets_df = csv_files.files.withColumns(key_columns)
    rows_df = csv_files.records(sheets_df, list(key_columns)).select(
        *key_columns,
        (F.col("record_no") + 1).alias("row_no"),
        csv.parse_record(F.col("record"), dialect.separator).alias("cells"),
    )
    misnamed_df = listing.files.where(holder_id.isNull()).select(
        "file_name",
        F.lit("misnamed").alias("fault"),
        F.when(
            F.col("file_name").endswith(".csv"),
            "the folder's name is not a holder's number",
        )
        .otherwise("the name does not end in .csv")
        .alias("reason"),
    )
    n_rows = F.col("n_records").alias("n_rows")
    files_df = sheets_df.select(
        "file_name", *key_columns, "encoding", n_rows, "fault", "reason"
    )
    return ExportedWorkbooks(
        rows_df, files_df.unionByName(misnamed_df, allowMissingColumns=True)
    )

"""Land statement CSV files in a folder and read them regardless of column layout.

Reading a folder reports on every file in it. Each file has a status row (``record_no`` 0), which
gives the reason if the file is rejected. Each record of an accepted file has a row with the five
required fields as strings.
"""

import hashlib
import shutil
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import NoVersionError
from tallyhouse.functions import csv
from tallyhouse.functions.parsing import null_if_missing
from tallyhouse.operators.columns import with_column_no_pushdown
from tallyhouse.sources.csv_files import NEVER_CLOSED, UNCLOSED_QUOTE, CsvFiles
from tallyhouse.sources.dialects import COMMA_UTF8, Dialect
from tallyhouse.sources.files import Listing, FileStore
from tallyhouse.sources.storage import Folder

# Maps each required CSV header to its output column name.
REQUIRED_HEADERS = {
    "Date Time": "date_time",
    "Amount": "amount",
    "Currency": "currency",
    "Description": "description",
    "Running Balance": "running_balance",
}

FILE_KEY_COLUMNS = ("file_id", "account_id")
HEADER_RECORD_NO = 0

RECORD_SCHEMA = "file_id bigint, record_no bigint, account_id bigint, " + ", ".join(
    f"{name} string" for name in REQUIRED_HEADERS.values()
)
INVALID_NAME_REASON = (
    "the name is not statement_<number>_<CURRENCY>_<first day>_<last day>.csv"
)

_NUM_SUBFOLDERS = 64
_COPY_BUFFER_BYTES = 8 << 20
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_LANDED_NAME_PATTERN = r"\Aaccount_(-?\d+)_file_(-?\d+)(?:_([A-Z]{3}))?\.csv\z"
_BANK_NAME_PATTERN = (
    rf"\Astatement_(\d+)_([A-Z]{{3}})_{_DATE_PATTERN}_{_DATE_PATTERN}\.csv\z"
)
# Matches a bank export even if the holder or a browser has changed the end of the file name.
_EXPORTED_NAME_PATTERN = r"(?s)\Astatement_(\d+)_([A-Z]{3})_.*\.csv\z"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Derives ``file_id`` (the sort key for an account's files), ``account_id`` and ``ledger_currency``
# from a DataFrame's ``file_name`` column. A null ``account_id`` means the file name is invalid.
FileNameParser = Callable[[DataFrame], DataFrame]


def numbered(files: DataFrame) -> DataFrame:
    """Derive numeric IDs from the names of landed uploads and bank exports, even renamed ones.

    For an export, ``account_id`` is the number in the name, and ``file_id`` increases with the last
    date in the name.
    """
    base_name = F.substring_index("file_name", "/", -1)
    upload_account, upload_id, upload_currency = (
        F.regexp_extract(base_name, _LANDED_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    export_account, export_currency = (
        F.regexp_extract(base_name, _EXPORTED_NAME_PATTERN, group) for group in (1, 2)
    )
    last_date = F.regexp_extract(base_name, rf"(?s).*({_DATE_PATTERN})", 1).try_cast(
        "date"
    )
    epoch_day = F.least(F.greatest(F.unix_date(last_date), F.lit(0)), F.lit(2**17 - 1))
    tie_breaker = F.shiftrightunsigned(F.xxhash64("file_name"), 18)
    export_id = F.shiftleft(epoch_day.cast("long"), 46) + tie_breaker
    return files.withColumns(
        {
            "file_id": F.coalesce(upload_id.try_cast("long"), export_id),
            "account_id": F.concat(upload_account, export_account).try_cast("long"),
            "ledger_currency": F.nullif(
                F.concat(upload_currency, export_currency), F.lit("")
            ),
        }
    )


def bank_named(files: DataFrame) -> DataFrame:
    """Derive string IDs, accepting only file names that fully match the bank's naming convention.

    ``account_id`` is the account number verbatim, of any length. Files are ordered by name.
    """
    base_name = F.substring_index("file_name", "/", -1)
    account_number, currency = (
        F.nullif(F.regexp_extract(base_name, _BANK_NAME_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    subfolder = F.left("file_name", F.length("file_name") - F.length(base_name))
    return files.withColumns(
        {
            "file_id": F.concat(base_name, subfolder),
            "account_id": account_number,
            "ledger_currency": currency,
        }
    )


# ---------------------------------------------------------------------------------------------
# Landing
# ---------------------------------------------------------------------------------------------


def land(uploads_df: DataFrame, folder: str) -> int:
    """Write each upload (``file_id``, ``account_id``, ``csv_text``) and return the new file count.

    Executors write the files in UTF-8. Writes are atomic and existing files are skipped, so task
    retries and reruns are idempotent. If the upload has a ``file_name`` that includes a currency,
    that currency is appended to the landed file name.
    """
    file_name = F.col("file_name") if "file_name" in uploads_df.columns else F.lit("")
    currency = F.regexp_extract(file_name, _EXPORTED_NAME_PATTERN, 2).alias("currency")
    return _land_files(
        uploads_df.select(*FILE_KEY_COLUMNS, currency, "csv_text"),
        folder,
        _write_upload,
    )


def land_exports(exports: Listing, folder: str) -> tuple[int, DataFrame]:
    """Copy bank exports byte for byte, returning the number of new files and the skipped files.

    Each copy keeps its name, in a subfolder named after its content hash. Copying is therefore
    idempotent, and different exports with the same name are all kept. Skipped files are reported
    with a ``path`` and a ``reason``.
    """
    is_export = F.isnotnull("account_id")
    files_df = numbered(exports.files)
    exports_df = (
        files_df.where(is_export)
        .select("file_name")
        .repartition(exports.n_tasks, "file_name")
    )
    n_landed = _land_files(
        exports_df, folder, partial(_copy_export, source_uri=exports.uri)
    )
    path = F.concat(F.lit(f"{exports.uri}/"), "file_name").alias("path")
    return n_landed, files_df.where(~is_export).select(
        path, F.lit(INVALID_NAME_REASON).alias("reason")
    )


def _land_files(df: DataFrame, folder: str, write_file: Callable[..., bool]) -> int:
    target = Folder(df.sparkSession, folder)
    target.create()
    uri = target.uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = FileStore(uri)
        for batch in batches:
            yield pa.record_batch(
                {"new": [sum(write_file(store, **row) for row in batch.to_pylist())]}
            )

    return df.mapInArrow(write_files, "new bigint").agg(F.sum("new")).first()[0] or 0


def _write_upload(
    store: FileStore, file_id: int, account_id: int, currency: str | None, csv_text: str
) -> bool:
    # Subfolders allow parallel listing. Empty uploads get a newline, as streams skip zero-byte files.
    suffix = f"_{currency}.csv" if currency else ".csv"
    target_name = (
        f"{file_id % _NUM_SUBFOLDERS:02d}/account_{account_id}_file_{file_id}{suffix}"
    )
    if is_new := target_name not in store:
        with store.create(target_name) as stream:
            stream.write(csv_text.encode() or b"\n")
    return is_new


def _copy_export(store: FileStore, source_uri: str, file_name: str) -> bool:
    with FileStore(source_uri).open(file_name) as source:
        digest = hashlib.sha256()
        while chunk := source.read(_COPY_BUFFER_BYTES):
            digest.update(chunk)
        content_hash = digest.hexdigest()
        target_name = (
            f"{content_hash[:2]}/{content_hash[2:24]}/{file_name.rpartition('/')[2]}"
        )
        if is_new := target_name not in store:
            source.seek(0)
            with store.create(target_name) as stream:
                shutil.copyfileobj(source, stream, _COPY_BUFFER_BYTES)
    return is_new


# ---------------------------------------------------------------------------------------------
# Reading
# ---------------------------------------------------------------------------------------------


def stream_landed_files(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``file_name`` and ``size`` of newly landed files without opening them."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files_df = reader.load(
        folder, maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    relative_path = F.substr("path", F.lit(len(Folder(spark, folder).qualified) + 2))
    return files_df.select(
        relative_path.alias("file_name"), F.col("length").alias("size")
    )


def read_landed_files(
    spark: SparkSession,
    folder: str,
    with_currency: bool = False,
    dialect: Dialect = COMMA_UTF8,
    name_parser: FileNameParser = numbered,
) -> DataFrame:
    """Read every file under the folder recursively. See ``read_listed_files`` for the output."""
    if not Folder(spark, folder).exists():
        raise NoVersionError(f"no statements have landed in {folder}")
    return read_listed_files(
        Listing.of_folder(spark, folder), with_currency, dialect, name_parser
    )


def read_listed_files(
    listing: Listing,
    with_currency: bool = False,
    dialect: Dialect = COMMA_UTF8,
    name_parser: FileNameParser = numbered,
) -> DataFrame:
    """Read files of any size into the same format as ``parse_uploads``, plus ``file_name``.

    ``with_currency`` adds ``ledger_currency`` and treats file names without a currency as invalid.
    Files with invalid names are not opened. Each file's status row also includes its ``size``.
    """
    has_valid_name = F.isnotnull("account_id")
    currency_columns = []
    if with_currency:
        has_valid_name = has_valid_name & F.isnotnull("ledger_currency")
        currency_columns = ["ledger_currency"]
    id_columns = [*FILE_KEY_COLUMNS, *currency_columns]
    parsed_listing = replace(listing, files=name_parser(listing.files))
    misnamed_df = parsed_listing.files.where(~has_valid_name).select(
        "file_name",
        "size",
        *id_columns,
        F.lit("misnamed").alias("fault"),
        F.lit(INVALID_NAME_REASON).alias("reason"),
    )
    csv_files = CsvFiles.scan(parsed_listing.where(has_valid_name), dialect)
    files_df = _with_missing_column_faults(
        _with_header_layout(name_parser(csv_files.files), dialect.separator)
    )
    status_df = files_df.select(misnamed_df.columns).union(misnamed_df)
    status_df = status_df.withColumn("record_no", F.lit(HEADER_RECORD_NO))
    records_df = csv_files.records(files_df, [*id_columns, "places"])
    return (
        _with_required_fields(
            records_df.where(F.col("record_no") != HEADER_RECORD_NO), dialect.separator
        )
        .select(*_get_record_columns(), *currency_columns, "file_name")
        .unionByName(status_df, allowMissingColumns=True)
    )


def find_ragged_records(
    listing: Listing,
    dialect: Dialect = COMMA_UTF8,
    name_parser: FileNameParser = numbered,
) -> DataFrame:
    """Return the records of readable statements whose field count differs from the header's.

    The reader treats missing fields as null and ignores extra ones, but either may indicate a
    truncated file, or an unquoted separator that has shifted the values after it.
    ``absent_columns`` lists the required columns that are missing from a short record.
    """
    parsed_listing = replace(listing, files=name_parser(listing.files)).where(
        F.isnotnull("account_id")
    )
    csv_files = CsvFiles.scan(parsed_listing, dialect)
    files_df = _with_missing_column_faults(
        _with_header_layout(name_parser(csv_files.files), dialect.separator)
    )
    records_df = csv_files.records(
        files_df, [*FILE_KEY_COLUMNS, "column_count", "places"]
    )
    found_fields = F.col("found_fields")
    n_fields = F.size(csv.split_raw_fields(F.col("record"), dialect.separator))
    absent_columns = [
        F.when(F.col("places")[i] >= found_fields, name)
        for i, name in enumerate(REQUIRED_HEADERS)
    ]
    return (
        with_column_no_pushdown(records_df, "found_fields", n_fields)
        .where(found_fields != F.col("column_count"))
        .select(
            *FILE_KEY_COLUMNS,
            "record_no",
            F.col("column_count").alias("expected_fields"),
            found_fields,
            F.nullif(F.concat_ws(", ", *absent_columns), F.lit("")).alias(
                "absent_columns"
            ),
        )
    )


def check_headers(uploads_df: DataFrame, separator: str = ",") -> DataFrame:
    """Return one row per upload with its column count and any missing required columns."""
    header = csv.extract_first_record(
        csv.strip_byte_order_mark(F.col("csv_text")), separator
    )
    return _with_header_layout(
        uploads_df.select(*FILE_KEY_COLUMNS, header.alias("header")), separator
    ).select(
        *FILE_KEY_COLUMNS,
        "column_count",
        "missing_columns",
        F.isnull("missing_columns").alias("accepted"),
    )


def parse_uploads(uploads_df: DataFrame, separator: str = ",") -> DataFrame:
    """Parse uploads into one row per CSV record, with the five required fields as strings.

    Every file also has a status row (``record_no`` 0). If its ``fault`` is set, the file has no
    other rows, and ``reason`` describes what needs fixing.
    """
    csv_text = F.col("csv_text")
    files_df = (
        uploads_df.select(
            *FILE_KEY_COLUMNS, csv.strip_byte_order_mark(csv_text).alias("csv_text")
        )
        .withColumn("header", csv.extract_first_record(csv_text, separator))
        .withColumn(
            "fault", F.when(csv.has_unclosed_quote(csv_text, separator), UNCLOSED_QUOTE)
        )
        .withColumn("reason", F.when(F.isnotnull("fault"), NEVER_CLOSED))
    )
    files_df = _with_missing_column_faults(_with_header_layout(files_df, separator))
    records = F.when(F.isnull("fault"), csv.records(csv_text, separator)).otherwise(
        F.array("header")
    )
    records_df = files_df.select(
        "*", F.posexplode(records).alias("record_no", "record")
    )
    return _with_required_fields(records_df, separator).select(
        *_get_record_columns(), "fault", "reason"
    )


def filter_data_records(df: DataFrame) -> DataFrame:
    """Drop the per-file status rows and their columns."""
    return df.where(F.col("record_no") != HEADER_RECORD_NO).drop(
        "fault", "reason", "size"
    )


def get_file_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a file: its IDs, plus ``file_name`` if present."""
    return [*FILE_KEY_COLUMNS, *{"file_name"}.intersection(df.columns)]


def _get_record_columns() -> list:
    return [
        "file_id",
        F.col("record_no").cast("long"),
        "account_id",
        *REQUIRED_HEADERS.values(),
    ]


def _with_header_layout(files: DataFrame, separator: str) -> DataFrame:
    """Parse ``header`` to find the index of each required column and list any that are missing."""
    header_names = F.col("names")
    missing_columns = [
        F.when(~F.array_contains(header_names, name), name) for name in REQUIRED_HEADERS
    ]
    column_indices = [
        F.array_position(header_names, name).cast("int") - 1
        for name in REQUIRED_HEADERS
    ]
    header_fields = F.coalesce(csv.parse_record(F.col("header"), separator), F.array())
    return with_column_no_pushdown(files, "names", header_fields).withColumns(
        {
            "column_count": F.size(header_names),
            "missing_columns": F.nullif(F.concat_ws(", ", *missing_columns), F.lit("")),
            "places": F.array(*column_indices),
        }
    )


def _with_missing_column_faults(files: DataFrame) -> DataFrame:
    """Flag files with missing columns, unless another fault prevented reading the header."""
    has_missing_columns = F.isnotnull("missing_columns") & (
        F.isnull("fault") | F.isnotnull("header")
    )
    reason = F.concat(F.lit("missing columns: "), "missing_columns")
    return files.withColumns(
        {
            "fault": F.when(has_missing_columns, "missing_columns").otherwise(
                F.col("fault")
            ),
            "reason": F.when(has_missing_columns, reason).otherwise(F.col("reason")),
        }
    )


def _with_required_fields(records_df: DataFrame, separator: str) -> DataFrame:
    """Extract the required fields from each data ``record`` using the indices in ``places``."""
    is_data_record = F.col("record_no") != HEADER_RECORD_NO
    columns = REQUIRED_HEADERS.values()
    return (
        records_df.withColumn(
            "fields",
            F.when(is_data_record, csv.split_raw_fields(F.col("record"), separator)),
        )
        .withColumns(
            {
                name: F.get("fields", F.col("places")[i])
                for i, name in enumerate(columns)
            }
        )
        .withColumns({name: csv.unquote(F.col(name)) for name in columns})
        .withColumns({name: null_if_missing(F.col(name)) for name in columns})
    )

"""Parse and validate holders' workbooks, where column names and order vary by sheet."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.parsing import null_if_missing
from tallyhouse.functions.text import slug
from tallyhouse.pensions import cleansing
from tallyhouse.pensions.cleansing import CASHFLOW, SNAPSHOT
from tallyhouse.session import MAX_BROADCAST_KEYS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.storage import WriteResult

# Required sheets and the headers that the jobs read from them. The platform header must match
# exactly; the others are compared after normalising.
SHEET_NAMES = {SNAPSHOT: "Balance Sheet", CASHFLOW: "Pension Cashflows"}
PLATFORM_HEADER = "Platform"
TYPED_COLUMNS = ("timestamp", "value")
DROPPED_SNAPSHOT_COLUMN = "token_amount"

HEADER_ROW = 1
LANDED = "landed"
_SHEET_KEY = ["holder_id", "sheet_name"]


@dataclass(frozen=True)
class WorkbookValidationResult:
    """The cleansed rows of valid workbooks, and a ``reason`` for each validation failure."""

    cleansed: DataFrame
    failures: DataFrame


def _filter_known_sheets(worksheet_rows: DataFrame) -> DataFrame:
    return worksheet_rows.where(F.col("sheet_name").isin(*SHEET_NAMES.values()))


def _extract_headers(worksheet_rows: DataFrame) -> DataFrame:
    header_rows = _filter_known_sheets(worksheet_rows).where(
        F.col("row_no") == HEADER_ROW
    )
    return header_rows.select(*_SHEET_KEY, F.col("cells").alias("header"))


def _records(worksheet_rows: DataFrame) -> DataFrame:
    return _filter_known_sheets(worksheet_rows).where(F.col("row_no") > HEADER_ROW)


def _normalize_header_names(header: Column) -> Column:
    return F.transform(header, lambda name: slug(F.coalesce(name, F.lit(""))))


def _is_dropped(clean_name: Column) -> Column:
    return (F.col("sheet_name") == SHEET_NAMES[SNAPSHOT]) & (
        clean_name == DROPPED_SNAPSHOT_COLUMN
    )


def _is_duplicate_name(clean_name: Column, clean_names: Column) -> Column:
    occurrences = F.size(clean_names) - F.size(F.array_remove(clean_names, clean_name))
    return (clean_name != "") & (occurrences > 1)


def missing_sheets(worksheet_rows: DataFrame) -> DataFrame:
    """Return one row per holder and required sheet missing from their workbook."""
    sheet_name = F.col("sheet_name")
    is_required_header = sheet_name.isin(*SHEET_NAMES.values()) & (
        F.col("row_no") == HEADER_ROW
    )
    missing_names = F.array_except(F.lit(list(SHEET_NAMES.values())), F.col("present"))
    return (
        worksheet_rows.groupBy("holder_id")
        .agg(F.collect_set(F.when(is_required_header, sheet_name)).alias("present"))
        .select("holder_id", F.explode(missing_names).alias("sheet_name"))
    )


def select_sheet_to_land(
    worksheet_rows: DataFrame, side: str, missing: DataFrame
) -> DataFrame:
    """Select the raw rows of one side's sheet, including its header, from complete workbooks."""
    is_selected = (F.col("sheet_name") == SHEET_NAMES[side]) & (
        F.col("row_no") >= HEADER_ROW
    )
    return worksheet_rows.where(is_selected).join(missing, "holder_id", "anti")


def with_file_status(files: DataFrame, missing: DataFrame) -> DataFrame:
    """Add each exported file's ``status``, landed record count and ``reason`` if it is not landed.

    ``missing`` lists each workbook's missing sheets. No sheet of an incomplete workbook is landed.
    """
    incomplete_workbooks = missing.groupBy("holder_id").agg(
        F.min("sheet_name").alias("lacking")
    )
    is_other = ~F.col("sheet_name").isin(*SHEET_NAMES.values())
    is_incomplete = F.isnotnull("lacking")
    skip_status = F.when(is_other, "other_sheet").when(
        is_incomplete, "incomplete_workbook"
    )
    skip_reason = F.when(is_other, "the job reads no sheet of this name").when(
        is_incomplete, F.concat(F.lit("the workbook has no readable "), "lacking")
    )
    status = F.coalesce("fault", skip_status, F.lit(LANDED))
    return files.join(incomplete_workbooks, "holder_id", "left").select(
        "file_name",
        *_SHEET_KEY,
        "encoding",
        status.alias("status"),
        F.coalesce("reason", skip_reason).alias("reason"),
        F.when(status == LANDED, F.col("n_rows") - HEADER_ROW)
        .otherwise(0)
        .alias("records_landed"),
    )


def cells(worksheet_rows: DataFrame) -> DataFrame:
    """Explode records to one row per header position, with the column name and cell text."""
    index = F.col("index")
    return (
        _records(worksheet_rows)
        .join(_extract_headers(worksheet_rows), _SHEET_KEY)
        .select("*", F.posexplode("header").alias("index", "name"))
        .select(
            *_SHEET_KEY,
            "row_no",
            (index + 1).alias("column_no"),
            F.nullif(F.col("name"), F.lit("")).alias("column_name"),
            F.nullif(F.get("cells", index), F.lit("")).alias("cell"),
        )
    )


def build_header_map(worksheet_rows: DataFrame) -> DataFrame:
    """Map each header to its normalised name, cleansing action and count of non-empty cells."""
    non_empty_counts = (
        _records(worksheet_rows)
        .select(*_SHEET_KEY, F.posexplode("cells").alias("index", "cell"))
        .where(F.col("cell") != "")
        .groupBy(*_SHEET_KEY, "index")
        .count()
    )
    columns = (
        _extract_headers(worksheet_rows)
        .withColumn("names", _normalize_header_names(F.col("header")))
        .select("*", F.posexplode("names").alias("index", "clean_name"))
    )
    name = F.col("clean_name")
    action = F.when(name.isin(*TYPED_COLUMNS), "typed").when(
        _is_dropped(name), "dropped"
    )
    return columns.join(non_empty_counts, [*_SHEET_KEY, "index"], "left").select(
        *_SHEET_KEY,
        (F.col("index") + 1).alias("column_no"),
        F.coalesce(F.get("header", F.col("index")), F.lit("")).alias("raw_name"),
        name,
        action.otherwise("kept").alias("action"),
        _is_duplicate_name(name, F.col("names")).alias("collides"),
        zero_if_null("count").alias("filled_cells"),
    )


def validate_workbooks(
    landed: DataFrame,
    allowed_platforms: DataFrame,
    write_failures: Callable[[DataFrame], WriteResult] = materialize,
) -> WorkbookValidationResult:
    """Validate and cleanse landed sheets. Any failure rejects that whole workbook, but no others.

    A workbook fails on a missing column, two headers that normalise to the same name, or a
    malformed timestamp on an allowed platform. Unknown columns are preserved in the
    ``other_columns`` map. Failures are written once, by ``write_failures``.
    """
    layouts = materialize(_resolve_sheet_layouts(_extract_headers(landed))).rows
    valid_layouts = layouts.where(F.isnull("reason"))
    records = _map_cells_to_columns(_records(landed).join(valid_layouts, _SHEET_KEY))
    typed = materialize(
        cleansing.with_typed_columns(
            records.join(allowed_platforms, "platform", "semi")
        )
    ).rows
    first_row = F.min(F.struct("row_id", "time_text"))
    time_error = F.format_string(
        "malformed time in row %d: %s", first_row.row_id, first_row.time_text
    )
    failures = write_failures(
        typed.where(F.col("malformed_time"))
        .groupBy(*_SHEET_KEY)
        .agg(time_error.alias("reason"))
        .union(layouts.where(F.isnotnull("reason")).select(*_SHEET_KEY, "reason"))
    )
    failed_holders = failures.rows.select("holder_id")
    if failures.count <= MAX_BROADCAST_KEYS:
        failed_holders = F.broadcast(failed_holders)
    valid_rows = typed.join(failed_holders, "holder_id", "anti").drop("sheet_name")
    return WorkbookValidationResult(
        valid_rows.select(cleansing.get_cleansed_columns(valid_rows)), failures.rows
    )


def _resolve_sheet_layouts(headers: DataFrame) -> DataFrame:
    """Return each sheet's normalised column ``names``, and a ``reason`` if its header is invalid."""
    names = F.col("names")
    missing = F.col("absent")
    duplicates = F.col("colliding")
    lookups = {PLATFORM_HEADER: F.col("header"), **dict.fromkeys(TYPED_COLUMNS, names)}
    missing_names = [
        F.when(F.array_position(header, name) == 0, name)
        for name, header in lookups.items()
    ]
    duplicate_names = F.array_distinct(
        F.filter(names, lambda name: _is_duplicate_name(name, names))
    )
    reason = F.when(missing != "", F.concat(F.lit("missing columns: "), missing)).when(
        duplicates != "", F.concat(F.lit("colliding columns: "), duplicates)
    )
    return (
        headers.withColumn("names", _normalize_header_names(F.col("header")))
        .withColumn("absent", F.concat_ws(", ", *missing_names))
        .withColumn("colliding", F.concat_ws(", ", duplicate_names))
        .select(*_SHEET_KEY, names, reason.alias("reason"))
    )


def _map_cells_to_columns(records: DataFrame) -> DataFrame:
    def get_cell(name: Column | str) -> Column:
        return null_if_missing(
            F.get("cells", F.array_position("names", name).cast("int") - 1)
        )

    extra_names = F.filter(
        "names",
        lambda name: ~name.isin("", "platform", *TYPED_COLUMNS) & ~_is_dropped(name),
    )
    return records.select(
        "side",
        F.col("row_no").alias("row_id"),
        *_SHEET_KEY,
        get_cell("platform").alias("platform"),
        get_cell("timestamp").alias("time_text"),
        get_cell("value").alias("value_text"),
        F.map_from_arrays(extra_names, F.transform(extra_names, get_cell)).alias(
            "other_columns"
        ),
    )


# ---------------------------------------------------------------------------------------------
# Job entry points that read a folder of input tables
# ---------------------------------------------------------------------------------------------


def run_worksheet_header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worksheet header's normalised name and whether it is typed, kept or dropped."""
    sheet_rows = spark.read.parquet(f"{data_dir}/worksheet_rows.parquet")
    return build_header_map(sheet_rows)

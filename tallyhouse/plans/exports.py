"""CSV exports for spreadsheets and other tools.

Each export takes a ``dialect`` (comma-separated UTF-8 by default) and extra ``options`` for Spark's
CSV writer. To read back an export written in a non-default dialect, pass the same dialect.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.ledger.balances import (
    DAILY_MONEY_COLUMNS,
    DAILY_SCHEMA,
    get_daily_key_columns,
)
from tallyhouse.ledger.transactions import (
    LINE_COLUMNS,
    LINE_ORDER,
    with_chronological_order,
    get_ledger_key_columns,
)
from tallyhouse.pensions.cleansing import (
    CASHFLOW,
    POT_KEY,
    SNAPSHOT,
    union_sides,
    with_slug_folder,
)
from tallyhouse.pensions.performance import (
    PERFORMANCE_MONEY_COLUMNS,
    PERFORMANCE_SCHEMA,
)
from tallyhouse.plans import pension_job
from tallyhouse.plans.ledger_job import (
    DAILY_BALANCES,
    TRANSACTIONS,
    LedgerJob,
    stage_loaded_lines,
)
from tallyhouse.plans.pension_job import (
    CLEANSED_DATASETS,
    PensionJob,
    stage_latest_sheet_versions,
)
from tallyhouse.sources.csv_tables import read_csv, write_csv
from tallyhouse.sources.dialects import COMMA_UTF8, Dialect
from tallyhouse.sources.layers import Lake, Layer, Version
from tallyhouse.sources.scratch import new_scratch_path, scratch_scope

log = logging.getLogger(__name__)

EXPORTED_TRANSACTIONS_SCHEMA = (
    "account_id bigint, position bigint, datetime timestamp_ntz, amount decimal(18,4), "
    "running_balance decimal(18,4), currency string, transaction_type string, description string"
)


def export_transactions(
    transactions: DataFrame,
    folder: str,
    order_by: Sequence[str] = LINE_ORDER,
    dialect: Dialect = COMMA_UTF8,
    row_count: int | None = None,
    **options,
) -> None:
    """Write stored transactions to a new folder, sorted by ledger and time within each file.

    Passing the ``row_count`` recorded in their version saves a pass over the data.
    """
    with scratch_scope():
        numbered = with_chronological_order(transactions, order_by, row_count)
        sorted_rows = numbered.sortWithinPartitions(
            *get_ledger_key_columns(numbered), "position"
        )
        write_csv(sorted_rows, folder, dialect, **options)


def export_daily_balances(
    daily_balances: DataFrame, folder: str, dialect: Dialect = COMMA_UTF8, **options
) -> None:
    """Write daily balances to a new folder, globally sorted by account and date."""
    write_csv(
        daily_balances.orderBy(*get_daily_key_columns(daily_balances), "date"),
        folder,
        dialect,
        **options,
    )


def export_performance(
    performance: DataFrame, folder: str, dialect: Dialect = COMMA_UTF8, **options
) -> None:
    """Write performance to a new folder, partitioned by platform slug and sorted by pot and time."""
    sorted_rows = with_slug_folder(performance).orderBy(
        "slug_folder", *POT_KEY, "timestamp"
    )
    write_csv(
        sorted_rows.drop("platform_slug"), folder, dialect, ["slug_folder"], **options
    )


def export_cleansed_sheet(
    cleansed: DataFrame, folder: str, dialect: Dialect = COMMA_UTF8, **options
) -> tuple[StructType, int]:
    """Write cleansed snapshots or cashflows to a new folder and return the schema and row count.

    Each workbook may have its own extra columns, so a combined header would grow with the number of
    holders. They are serialised as a JSON object in ``other_columns`` instead.
    """
    if "other_columns" in cleansed.columns:
        non_null_cells = F.map_filter("other_columns", lambda _, cell: cell.isNotNull())
        cleansed = cleansed.withColumn("other_columns", F.to_json(non_null_cells))
    observation = Observation()
    sorted_rows = cleansed.sortWithinPartitions("holder_id", "row_id")
    write_csv(
        sorted_rows.observe(observation, F.count("*").alias("records")),
        folder,
        dialect,
        **options,
    )
    return cleansed.schema, observation.get["records"]


def publish_cleansed_sheets(
    cleansed: Version,
    export_layer: Layer,
    stamp: str | None = None,
    dialect: Dialect = COMMA_UTF8,
) -> Version:
    """Export both datasets of a cleansed pension version as CSV, under one new version."""
    with export_layer.publish(stamp) as version:
        for dataset in CLEANSED_DATASETS.values():
            folder = version.path(dataset)
            schema, row_count = export_cleansed_sheet(
                cleansed.read(dataset), folder, dialect
            )
            version.register(dataset, schema, rows=row_count)
            log.info("exported %d records of %s to %s", row_count, dataset, folder)
        version.notes.update(cleansed.as_source())
        if dialect != COMMA_UTF8:
            version.notes["dialect"] = asdict(dialect)
    return version


def read_published_sheets(version: Version) -> DataFrame:
    """Read and union both datasets written by ``publish_cleansed_sheets``, restoring their types."""
    datasets = CLEANSED_DATASETS[SNAPSHOT], CLEANSED_DATASETS[CASHFLOW]
    spark = version.layer.spark
    dialect = (
        Dialect(**version.notes["dialect"]) if "dialect" in version.notes else None
    )
    sides = [
        read_csv(spark, version.path(d), version.schema(d), dialect) for d in datasets
    ]
    rows = union_sides(*sides)
    if "other_columns" in rows.columns:
        rows = rows.withColumn(
            "other_columns", F.from_json("other_columns", "map<string, string>")
        )
    return rows


def read_exported_transactions(
    spark: SparkSession,
    folder: str,
    by_currency: bool = False,
    dialect: Dialect | None = None,
) -> DataFrame:
    key_schema = (
        "account_id bigint, ledger_currency string"
        if by_currency
        else "account_id bigint"
    )
    schema = EXPORTED_TRANSACTIONS_SCHEMA.replace("account_id bigint", key_schema)
    return read_csv(spark, folder, schema, dialect)


def read_exported_daily_balances(
    spark: SparkSession,
    folder: str,
    by_currency: bool = False,
    dialect: Dialect | None = None,
) -> DataFrame:
    key_schema = (
        "account_id bigint, currency string" if by_currency else "account_id bigint"
    )
    return read_csv(
        spark, folder, DAILY_SCHEMA.replace("account_id bigint", key_schema), dialect
    )


def read_exported_performance(
    spark: SparkSession, folder: str, dialect: Dialect | None = None
) -> DataFrame:
    return read_csv(spark, folder, PERFORMANCE_SCHEMA, dialect)


# ---------------------------------------------------------------------------------------------
# Job entry points that export a folder of input tables to a new lake and read the output back
# ---------------------------------------------------------------------------------------------


def run_transactions_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export transactions to CSV in chronological order and read them back as typed rows."""
    lines = spark.read.parquet(f"{data_dir}/statement_lines.parquet")
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    cleansed = LedgerJob(lake).cleanse_lines(lines.select("line_id", *LINE_COLUMNS))
    folder = lake.path("exports", TRANSACTIONS)
    row_count = cleansed.metrics[TRANSACTIONS]["rows"]
    export_transactions(cleansed.read(TRANSACTIONS), folder, row_count=row_count)
    exported = read_exported_transactions(spark, folder)
    money_columns = ("amount", "running_balance")
    return exported.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_daily_balances_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staged daily balances to CSV and read them back as typed rows."""
    folder = Lake(spark, new_scratch_path(spark, "lake")).path(
        "exports", DAILY_BALANCES
    )
    export_daily_balances(stage_loaded_lines(spark, data_dir), folder)
    exported = read_exported_daily_balances(spark, folder)
    return exported.withColumns(
        {name: F.col(name).cast("double") for name in DAILY_MONEY_COLUMNS}
    )


def run_pension_cleansed_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleansed workbooks to CSV and read them back with ``other_columns`` exploded."""
    rows = spark.read.parquet(f"{data_dir}/worksheet_rows.parquet")
    platforms = spark.read.parquet(f"{data_dir}/platforms.parquet")
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    pension_job.land_workbooks(lake, rows)
    cleansed = PensionJob(lake, platforms).cleanse_workbooks()
    exported = publish_cleansed_sheets(
        cleansed, lake.layer(pension_job.DOMAIN, "exports")
    )
    cells = read_published_sheets(exported).select(
        "*", F.explode_outer("other_columns").alias("column_name", "cell")
    )
    return cells.select(
        "holder_id",
        "side",
        F.col("row_id").alias("row_no"),
        "column_name",
        "platform",
        "timestamp",
        F.col("value").cast("double"),
        "cell",
    )


def run_performance_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staged performance to CSV, partitioned by platform, and read it back as typed rows."""
    folder = Lake(spark, new_scratch_path(spark, "lake")).path(
        "exports", pension_job.PERFORMANCE
    )
    export_performance(
        stage_latest_sheet_versions(spark, data_dir).latest_performance(), folder
    )
    exported = read_exported_performance(spark, folder)
    return exported.withColumns(
        {name: F.col(name).cast("double") for name in PERFORMANCE_MONEY_COLUMNS}
    )

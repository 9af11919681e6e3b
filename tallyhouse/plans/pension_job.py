"""Pension pipeline: load workbooks into versioned raw, cleansed and performance datasets."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import MalformedDataError, NoVersionError
from tallyhouse.operators.columns import create_empty_df
from tallyhouse.pensions import audits, cleansing, revisions, workbooks
from tallyhouse.pensions.cleansing import CASHFLOW, POT_KEY, SNAPSHOT, with_slug_folder
from tallyhouse.pensions.performance import (
    PERFORMANCE_MONEY_COLUMNS,
    PERFORMANCE_SCHEMA,
    kpis,
    performance,
    performance_series,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.layers import (
    DEFAULT_ENVIRONMENT,
    Lake,
    Layer,
    Version,
    next_version_stamp,
)
from tallyhouse.sources.scratch import materialize, new_scratch_path, scratch_scope

log = logging.getLogger(__name__)

DOMAIN = "pensions"
RAW_DATASETS = {SNAPSHOT: "asset_snapshots_raw", CASHFLOW: "cashflows_raw"}
CLEANSED_DATASETS = {SNAPSHOT: "pension_snapshots", CASHFLOW: "pension_cashflows"}
MISSING_SHEETS = "missing_sheets"
FAILED_WORKBOOKS = "failed_workbooks"
QUARANTINE = "quarantine"
PERFORMANCE = "performance"
POT_VERSIONS = "latest_version_by_pot"
SKIPPED_POTS = "skipped_pots"
PAST_RUNS = "performance_by_run"
LATEST_RUNS = "latest_run_by_pot"
SHEET_FILES = "sheet_files"
_RUN_PARTITION_COLUMNS = ("run", "slug_folder")


@dataclass(frozen=True)
class StagingOutcome:
    """Result of the staging step.

    ``version`` is None if no pot qualified. ``skipped_pots`` lists the pots that are missing
    snapshots or cashflows.
    """

    version: Version | None
    skipped_pots: DataFrame


@dataclass(frozen=True)
class PensionRun:
    """The versions published by one pipeline run."""

    raw: Version
    cleansed: Version
    staging: StagingOutcome

    def failed_workbooks(self) -> DataFrame:
        """Return every error that excluded a workbook from the run, by holder and sheet."""
        errors_df = self.raw.read(MISSING_SHEETS).withColumn(
            "reason", F.lit("missing sheet")
        )
        if SHEET_FILES in self.raw:
            unreadable_df = self.raw.read(SHEET_FILES).where(
                F.col("sheet_name").isin(*workbooks.SHEET_NAMES.values())
                & ~F.col("status").isin(workbooks.LANDED, "incomplete_workbook")
            )
            missing_df = errors_df.join(
                unreadable_df, ["holder_id", "sheet_name"], "anti"
            )
            errors_df = missing_df.union(unreadable_df.select(errors_df.columns))
        return errors_df.unionByName(self.cleansed.read(FAILED_WORKBOOKS))


class PensionJob:
    """Runs the pension pipeline stages on one lake. ``platforms`` lists the known platforms."""

    def __init__(self, lake: Lake, platforms: DataFrame):
        self.spark = lake.spark
        self.allowed = cleansing.get_pension_platforms(platforms)
        self.raw = lake.layer(DOMAIN, "raw")
        self.cleansed = lake.layer(DOMAIN, "cleansed")
        self.staging = lake.layer(DOMAIN, "staging")

    def complete_run(self, raw: Version) -> PensionRun:
        """Cleanse and stage a raw version under its stamp, reusing any outputs built from it."""
        cleansed = self.cleansed.find_built_from(CLEANSED_DATASETS[SNAPSHOT], raw)
        cleansed = cleansed or self.cleanse_workbooks(raw.stamp, raw)
        if staged := self.staging.find_built_from(PERFORMANCE, cleansed):
            return PensionRun(
                raw, cleansed, StagingOutcome(staged, staged.read(SKIPPED_POTS))
            )
        return PensionRun(raw, cleansed, self.stage_performance(raw.stamp, cleansed))

    def cleanse_workbooks(
        self, stamp: str | None = None, source: Version | None = None
    ) -> Version:
        """Cleanse raw sheets (the latest by default) and record failed workbooks with reasons."""
        raw_df = read_sides(self.raw, RAW_DATASETS, source)
        with scratch_scope(), self.cleansed.publish(stamp) as version:
            validated = workbooks.validate_workbooks(
                raw_df, self.allowed, partial(version.write, FAILED_WORKBOOKS)
            )
            _write_cleansed(version, validated.cleansed)
            version.notes.update(source.as_source() if source else {})
        if failed_count := version.metrics[FAILED_WORKBOOKS]["rows"]:
            log.warning(
                "%d sheets failed; see %s", failed_count, version.path(FAILED_WORKBOOKS)
            )
        return version

    def cleanse_copies(
        self,
        snapshots: DataFrame,
        cashflows: DataFrame,
        stamp: str | None = None,
        strict: bool = False,
    ) -> Version:
        """Cleanse each holder's latest raw sheet versions. Raise if either input is empty.

        Pension rows with a malformed timestamp are quarantined, or fail the run if ``strict``.
        """
        for side, side_df in ((SNAPSHOT, snapshots), (CASHFLOW, cashflows)):
            if side_df.isEmpty():
                raise NoVersionError(f"there is no version of {RAW_DATASETS[side]}")
        return self.publish_cleansed(
            cleansing.get_latest_sheet_versions(snapshots, cashflows), stamp, strict
        )

    def publish_cleansed(
        self, raw_df: DataFrame, stamp: str | None = None, strict: bool = False
    ) -> Version:
        """Cleanse raw snapshot and cashflow rows and publish both datasets under one version."""
        typed_df = cleansing.with_typed_columns(
            raw_df.join(self.allowed, "platform", "semi")
        )
        with self.cleansed.publish(stamp) as version:
            _write_cleansed(version, typed_df)
            if malformed_count := version.metrics[QUARANTINE]["rows"]:
                message = f"{malformed_count} rows have a malformed time; see {version.path(QUARANTINE)}"
                if strict:
                    raise MalformedDataError(message)
                log.warning(message)
        return version

    def latest_cleansed(self) -> DataFrame:
        """Union the latest cleansed snapshots and cashflows. Raise if either has no version."""
        return read_sides(self.cleansed, CLEANSED_DATASETS)

    def stage_performance(
        self, stamp: str | None = None, source: Version | None = None
    ) -> StagingOutcome:
        """Write performance to the staging layer, partitioned by platform slug.

        Nothing is written unless at least one pot has both snapshots and cashflows. ``source`` is
        the cleansed version to stage and defaults to the latest version of each dataset.
        """
        cleansed_df = read_sides(self.cleansed, CLEANSED_DATASETS, source)
        is_skipped = F.col("status") != audits.BOTH_SIDES
        with scratch_scope():
            coverage = materialize(
                audits.compute_coverage(cleansed_df), staged=F.count_if(~is_skipped)
            )
            staged_count = coverage.metrics["staged"]
            if skipped_count := coverage.count - staged_count:
                log.warning(
                    "skipped %d pots that lack either valuations or cashflows",
                    skipped_count,
                )
            if not staged_count:
                log.warning(
                    "no pot has both valuations and cashflows, so nothing was staged"
                )
                return StagingOutcome(None, audits.compute_coverage(cleansed_df))

            with self.staging.publish(stamp) as version:
                index_df = self._index(coverage.rows.where(~is_skipped), version.stamp)
                index_metrics = {
                    name: F.collect_set(name) for name in ("platform", "version")
                }
                performance_df = with_slug_folder(performance(cleansed_df)).hint(
                    "rebalance", "slug_folder"
                )
                write_result, *_ = run_concurrently(
                    self.spark,
                    lambda: version.write(
                        PERFORMANCE, performance_df, partition_by=["slug_folder"]
                    ),
                    lambda: version.write(POT_VERSIONS, index_df, **index_metrics),
                    lambda: version.write(
                        SKIPPED_POTS, coverage.rows.where(is_skipped)
                    ),
                )
                version.notes.update(source.as_source() if source else {})
        log.info(
            "staged %d rows of %d pots as version %s",
            write_result.count,
            staged_count,
            version.stamp,
        )
        return StagingOutcome(version, version.read(SKIPPED_POTS))

    def _index(self, staged_pots_df: DataFrame, stamp: str) -> DataFrame:
        """Upsert the staged pots into the previous run's index of the latest version per pot."""
        pots_df = staged_pots_df.select(*POT_KEY, F.lit(stamp).alias("version"))
        for previous_version in self.staging.versions(POT_VERSIONS):
            if previous_version.stamp < stamp:
                return _get_latest_version_per_pot(
                    pots_df.union(previous_version.read(POT_VERSIONS))
                )
        return pots_df

    def latest_performance(self) -> DataFrame:
        """Return the latest staged performance series for each holder and platform.

        A pot skipped by the last run falls back to its earlier series. Only the partitions of
        allowed platforms are read, and a warning is logged for each one with no staged data.
        """
        latest_version = next(self.staging.versions(POT_VERSIONS), None)
        index_metrics = (
            latest_version.metrics[POT_VERSIONS] if latest_version else {"platform": []}
        )
        unstaged_df = self.allowed.where(
            ~F.col("platform").isin(index_metrics["platform"])
        )
        for row in unstaged_df.toLocalIterator():
            log.warning("platform %s has no staged performance", row.platform)
        if latest_version is None:
            return create_empty_df(self.spark, PERFORMANCE_SCHEMA)

        df = self.staging.read_history(PERFORMANCE, self._in_force(latest_version))
        allowed_df = with_slug_folder(self.allowed).drop("platform_slug")
        df = df.join(allowed_df, allowed_df.columns, "semi").select(df.columns)
        if len(index_metrics["version"]) > 1:
            index_df = latest_version.read(POT_VERSIONS)
            df = df.join(index_df, [*POT_KEY, "version"], "semi").select(df.columns)
        return df.drop("platform_slug", "slug_folder", "version")

    def staged_row_count(self) -> int:
        """Return an upper bound on the ``latest_performance`` row count, from version metrics."""
        active_versions = self._in_force(
            next(self.staging.versions(POT_VERSIONS), None)
        )
        return sum(version.metrics[PERFORMANCE]["rows"] for version in active_versions)

    def _in_force(self, latest_version: Version | None) -> list[Version]:
        """Return the staged versions that are still the latest for at least one pot."""
        stamps = (
            latest_version.metrics[POT_VERSIONS]["version"] if latest_version else []
        )
        return [self.staging.find(PERFORMANCE, stamp) for stamp in stamps]

    def backfill(
        self, snapshots: DataFrame, cashflows: DataFrame, stamp: str | None = None
    ) -> Version:
        """Backfill performance for every historical run, partitioned by run and platform slug.

        Also writes an index of the latest run per pot, so readers do not have to scan for it.
        """
        raw_df = cleansing.union_sides(snapshots, cashflows)
        with scratch_scope(), self.staging.publish(stamp) as version:
            runs_df = revisions.performance_by_run(raw_df, self.allowed)
            pot_runs_df = materialize(runs_df.groupBy(*POT_KEY, "version").count()).rows
            output_df = _with_run_partition_columns(runs_df)
            counts_df = _with_run_partition_columns(pot_runs_df)
            sort_columns = ["holder_id", "timestamp"]
            run_concurrently(
                self.spark,
                lambda: version.write_split(
                    PAST_RUNS,
                    output_df,
                    _RUN_PARTITION_COLUMNS,
                    sort_columns,
                    counts_df,
                ),
                lambda: version.write(
                    LATEST_RUNS, _get_latest_version_per_pot(pot_runs_df)
                ),
            )
        log.info("backfilled version %s: %s", version.stamp, version.metrics)
        return version

    def latest_backfilled(self) -> DataFrame:
        """Return each pot's series from the latest run that staged it, which may vary by pot."""
        version = self.staging.latest(PAST_RUNS)
        latest_runs_df = version.read(LATEST_RUNS)
        partitions_df = _with_run_partition_columns(latest_runs_df).select(
            *_RUN_PARTITION_COLUMNS
        )
        runs_df = version.read_folders(PAST_RUNS, partitions_df).withColumnRenamed(
            "run", "version"
        )
        return runs_df.join(latest_runs_df, [*POT_KEY, "version"], "semi").drop(
            "slug_folder"
        )


def _write_cleansed(version: Version, rows: DataFrame) -> None:
    """Write snapshots, cashflows and any quarantined ``malformed_time`` rows in a single pass."""
    output_columns = [
        name for name in cleansing.get_cleansed_columns(rows) if name != "side"
    ]
    columns_by_dataset = dict.fromkeys(CLEANSED_DATASETS.values(), output_columns)
    dataset_col = F.when(
        cleansing.is_side(SNAPSHOT), CLEANSED_DATASETS[SNAPSHOT]
    ).otherwise(CLEANSED_DATASETS[CASHFLOW])
    if "malformed_time" in rows.columns:
        is_malformed = F.col("malformed_time")
        dataset_col = F.when(is_malformed, QUARANTINE).otherwise(dataset_col)
        columns_by_dataset[QUARANTINE] = rows.drop(
            "timestamp", "value", "malformed_time"
        ).columns
        raw_text_cols = {
            name: F.when(is_malformed, F.col(name))
            for name in ("time_text", "value_text")
        }
        rows = rows.withColumns(raw_text_cols)
    version.write_group(
        "sheets", rows.withColumn("dataset", dataset_col), columns_by_dataset
    )
    for name in CLEANSED_DATASETS.values():
        log.info("cleansed %d rows into %s", version.metrics[name]["rows"], name)


def _get_latest_version_per_pot(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*POT_KEY).agg(F.max("version").alias("version"))


def _with_run_partition_columns(rows: DataFrame) -> DataFrame:
    return with_slug_folder(rows).withColumnRenamed("version", "run")


def read_sides(
    layer: Layer, datasets: Mapping[str, str], version: Version | None = None
) -> DataFrame:
    """Union the snapshot and cashflow datasets of ``version``, or the latest of each by default."""
    read = version.read if version else layer.read_latest
    return cleansing.union_sides(read(datasets[SNAPSHOT]), read(datasets[CASHFLOW]))


def land_workbooks(
    lake: Lake,
    worksheet_rows: DataFrame,
    stamp: str | None = None,
    files: DataFrame | None = None,
) -> Version:
    """Ingest both sheets of every complete workbook, untransformed, into one raw version.

    If the rows were read from exported ``files``, also record the ingestion status of each file.
    """
    is_data_row = F.col("row_no") > workbooks.HEADER_ROW
    with lake.layer(DOMAIN, "raw").publish(stamp) as version:
        missing = version.write(
            MISSING_SHEETS, workbooks.missing_sheets(worksheet_rows)
        )
        if missing.count:
            log.warning("%d sheets are missing; see %s", missing.count, missing.path)
        if files is not None:
            file_status_df = workbooks.with_file_status(files, missing.rows)
            not_landed_metric = F.count_if(F.col("status") != workbooks.LANDED)
            status_result = version.write(
                SHEET_FILES, file_status_df, not_landed=not_landed_metric
            )
            if not_landed_count := status_result.metrics["not_landed"]:
                log.warning(
                    "%d files did not land; see %s",
                    not_landed_count,
                    status_result.path,
                )
        sheets_by_dataset = {
            dataset: workbooks.select_sheet_to_land(worksheet_rows, side, missing.rows)
            for side, dataset in RAW_DATASETS.items()
        }
        for dataset, write_result in version.write_all(
            sheets_by_dataset, records=F.count_if(is_data_row)
        ).items():
            log.info(
                "landed %d records in %s", write_result.metrics["records"], dataset
            )
    return version


def refresh(
    spark: SparkSession,
    root: str,
    environment: str = DEFAULT_ENVIRONMENT,
    *,
    worksheet_rows: DataFrame,
    platforms: DataFrame,
    stamp: str | None = None,
) -> PensionRun:
    """Run the full pension pipeline: ingest the workbooks, cleanse them and stage performance.

    A failed stage raises and publishes nothing, so it is always safe to rerun. Pass the ``stamp``
    of an interrupted run to resume it, skipping the stages that already completed.
    """
    lake = Lake(spark, root, environment)
    job = PensionJob(lake, platforms)
    stamp = stamp or next_version_stamp(job.raw, job.cleansed, job.staging)
    log.info("pension job run %s in %s", stamp, environment)
    raw = job.raw.find(RAW_DATASETS[SNAPSHOT], stamp) or land_workbooks(
        lake, worksheet_rows, stamp
    )
    return job.complete_run(raw)


# ---------------------------------------------------------------------------------------------
# Entry points: run a job on a directory of input tables in a new lake and read back the output
# ---------------------------------------------------------------------------------------------


def run_pension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the holders' workbooks and return the staged performance."""
    worksheet_rows_df = spark.read.parquet(f"{data_dir}/worksheet_rows.parquet")
    platforms_df = spark.read.parquet(f"{data_dir}/platforms.parquet")
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    refresh(spark, lake.root, worksheet_rows=worksheet_rows_df, platforms=platforms_df)
    performance_df = PensionJob(lake, platforms_df).latest_performance()
    return performance_df.withColumns(
        {name: F.col(name).cast("double") for name in PERFORMANCE_MONEY_COLUMNS}
    )


def run_worksheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both sheets into the raw layer and return every ingested cell."""
    worksheet_rows_df = spark.read.parquet(f"{data_dir}/worksheet_rows.parquet")
    version = land_workbooks(
        Lake(spark, new_scratch_path(spark, "lake")), worksheet_rows_df
    )
    cells_df = workbooks.cells(read_sides(version.layer, RAW_DATASETS, version))
    dataset_by_sheet = {
        sheet: RAW_DATASETS[side] for side, sheet in workbooks.SHEET_NAMES.items()
    }
    return cells_df.withColumnRenamed("sheet_name", "dataset").replace(
        dataset_by_sheet, subset=["dataset"]
    )


def run_pension_cleanse(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cleanse each holder's latest sheet versions and return the typed pension rows."""
    snapshots_df = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows_df = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    platforms_df = spark.read.parquet(f"{data_dir}/platforms.parquet")
    job = PensionJob(Lake(spark, new_scratch_path(spark, "lake")), platforms_df)
    job.cleanse_copies(snapshots_df, cashflows_df, strict=strict)
    columns = ["side", "row_id", *POT_KEY, "timestamp", "value", "entry_note"]
    cleansed_df = job.latest_cleansed().select(columns)
    return cleansed_df.withColumn("value", F.col("value").cast("double"))


def run_pension_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cleansed data and return each pot's series of cash invested, value and gain."""
    performance_df = stage_latest_sheet_versions(spark, data_dir).latest_performance()
    return performance_df.withColumns(
        {name: F.col(name).cast("double") for name in PERFORMANCE_MONEY_COLUMNS}
    )


def run_pension_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pension dashboard KPIs for each pot."""
    kpis_df = kpis(stage_latest_sheet_versions(spark, data_dir).latest_performance())
    money_columns = ("pension_value", "cash_invested", "gain_loss_absolute")
    return kpis_df.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_performance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for the pension value and gain charts."""
    job = stage_latest_sheet_versions(spark, data_dir)
    series_df = performance_series(job.latest_performance(), job.staged_row_count())
    money_columns = (
        "cash_invested",
        "pension_value",
        "imputed_pension_value",
        "gain_loss_absolute",
    )
    return series_df.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def run_performance_publish_by_platform(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Backfill every historical run and return the latest published series for each pot."""
    snapshots_df = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows_df = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    platforms_df = spark.read.parquet(f"{data_dir}/platforms.parquet")
    job = PensionJob(Lake(spark, new_scratch_path(spark, "lake")), platforms_df)
    job.backfill(snapshots_df, cashflows_df)
    metric_columns = ["cash_invested", "pension_value", "imputed_pension_value"]
    latest_df = job.latest_backfilled().select(
        *POT_KEY, "timestamp", "platform_slug", "version", *metric_columns
    )
    money_columns = ("cash_invested", "pension_value", "imputed_pension_value")
    return latest_df.withColumns(
        {name: F.col(name).cast("double") for name in money_columns}
    )


def stage_latest_sheet_versions(spark: SparkSession, data_dir: str) -> PensionJob:
    """Cleanse and stage the latest sheet versions in a new lake, and return the job."""
    snapshots_df = spark.read.parquet(f"{data_dir}/asset_snapshots.parquet")
    cashflows_df = spark.read.parquet(f"{data_dir}/pension_cashflows.parquet")
    platforms_df = spark.read.parquet(f"{data_dir}/platforms.parquet")
    latest_df = cleansing.get_latest_sheet_versions(snapshots_df, cashflows_df)
    job = PensionJob(Lake(spark, new_scratch_path(spark, "lake")), platforms_df)
    job.publish_cleansed(latest_df)
    job.stage_performance()
    return job

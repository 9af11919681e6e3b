"""Exactly-once streaming ingestion of landed statement CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.ledger import uploads
from tallyhouse.plans.ledger_job import DOMAIN, REFUSED_FILES
from tallyhouse.sources import statement_files
from tallyhouse.sources.dialects import COMMA_UTF8, Dialect
from tallyhouse.sources.files import Listing
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.layers import Lake
from tallyhouse.sources.storage import Folder
from tallyhouse.streaming import runner

log = logging.getLogger(__name__)

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StatementInbox:
    """Ingests the raw folder. Each table commits a batch atomically, with the ingestion log last."""

    def __init__(self, lake: Lake, dialect: Dialect = COMMA_UTF8):
        self.spark = lake.spark
        self.dialect = dialect
        self.folder = lake.path(DOMAIN, "raw")
        loaded_path = lake.path(DOMAIN, "loaded")
        file_key = statement_files.FILE_KEY_COLUMNS
        self._progress = f"{loaded_path}/_progress"
        self._records = KeyedTable(
            self.spark,
            f"{loaded_path}/records",
            statement_files.RECORD_SCHEMA,
            [*file_key, "record_no"],
        )
        file_name_key = [*file_key, "file_name"]
        self._refused = KeyedTable(
            self.spark,
            f"{loaded_path}/{REFUSED_FILES}",
            uploads.REJECTION_SCHEMA,
            file_name_key,
        )
        self._outcomes = KeyedTable(
            self.spark, f"{loaded_path}/outcomes", uploads.OUTCOME_SCHEMA, file_name_key
        )

    def records(self) -> DataFrame:
        """Return the raw records of all loaded files."""
        return self._records.read()

    def refused(self) -> DataFrame:
        """Return the rejected files with their rejection reasons."""
        return self._refused.read()

    def outcomes(self) -> DataFrame:
        """Return the ingestion log, with one row per file."""
        return self._outcomes.read()

    def outstanding(self) -> DataFrame:
        """Return the landed files that are missing from the ingestion log, each with a ``reason``.

        The streaming file source skips hidden files and files that are empty at listing time.
        """
        reason = (
            F.when(
                F.col("file_name").rlike(r"(\A|/)[._]"),
                "the name starts with '.' or '_'",
            )
            .when(F.col("size") == 0, "the file has no bytes")
            .otherwise("the stream has not taken the file")
        )
        landed_df = Listing.of_folder(self.spark, self.folder).files
        return landed_df.join(self.outcomes(), "file_name", "anti").withColumn(
            "reason", reason
        )

    def follow(
        self, files_per_batch: int = 10_000, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that ingests the files not processed by earlier runs."""
        Folder(self.spark, self.folder).create()
        new_files_df = statement_files.stream_landed_files(
            _with_listing_parallelism(self.spark), self.folder, files_per_batch
        )
        return runner.start(new_files_df, self._apply, self._progress, trigger_interval)

    def _apply(self, batch_id: int, new_files_df: DataFrame) -> None:
        listing = Listing.of_files(self.folder, new_files_df)
        validated = uploads.validate_files(
            statement_files.read_listed_files(listing, dialect=self.dialect)
        )
        self._records.append(batch_id, validated.accepted)
        self._refused.append(batch_id, validated.refused)
        self._outcomes.append(batch_id, validated.outcomes)
        log.info("ingested batch %d: %s", batch_id, validated.counts)


def _with_listing_parallelism(spark: SparkSession) -> SparkSession:
    """Clone the session so that listing a batch's files uses one task per core, not one per file."""
    session = spark.newSession()
    parallelism = str(spark.sparkContext.defaultParallelism)
    target_conf = {_LISTING_TASKS_SETTING: parallelism, **spark.conf.getAll}
    for name, value in target_conf.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(name) or name.startswith("spark.tallyhouse."):
            session.conf.set(name, value)
    return session

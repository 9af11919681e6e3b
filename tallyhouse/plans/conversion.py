"""Convert a folder of CSV files, such as statements or exported sheets, to another dialect.

Separators and encodings vary across banks, spreadsheets and downstream tools. Conversion preserves
the text of every field, regardless of each file's schema.
"""

import logging
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import csv
from tallyhouse.operators.columns import with_column_no_pushdown
from tallyhouse.sources import csv_files
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.dialects import COMMA_UTF8, Dialect
from tallyhouse.sources.files import Listing
from tallyhouse.sources.layers import Layer, Version
from tallyhouse.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

CONVERTED_FILES = "converted_files"
SOURCE_FILES = "source_files"


def convert(
    folder: str,
    export_layer: Layer,
    source_dialect: Dialect = COMMA_UTF8,
    target_dialect: Dialect = COMMA_UTF8,
    stamp: str | None = None,
) -> Version:
    """Convert every file under ``folder`` to ``target_dialect`` and publish a new version.

    All non-empty records are exported, including headers and duplicates. The version also lists
    every source file with the encoding it was read in or the reason it was rejected. A rejected
    file does not block the others. A character that ``target_dialect`` cannot encode fails the
    whole job, and nothing is published.
    """
    with scratch_scope(), export_layer.publish(stamp) as version:
        sources = CsvFiles.scan(
            Listing.of_folder(export_layer.spark, folder), source_dialect
        )
        file_statuses = sources.files.select(
            "file_name", "size", "encoding", "fault", "reason"
        )
        file_report = version.write(
            SOURCE_FILES, file_statuses, refused=F.count("fault")
        )
        cells = csv.parse_record(F.col("record"), source_dialect.separator)
        records = with_column_no_pushdown(sources.records(), "cells", cells).drop(
            "record"
        )
        non_empty = records.where(F.array_max("cells") != "")
        record_count = csv_files.write_parts(
            non_empty, version.path(CONVERTED_FILES), target_dialect
        )
        version.register(CONVERTED_FILES, non_empty.schema, rows=record_count)
        version.notes["dialect"] = asdict(target_dialect)
    log.info("converted %d records to %s", record_count, version.path(CONVERTED_FILES))
    if rejected_count := file_report.metrics["refused"]:
        log.warning(
            "refused %d of %d files; see %s",
            rejected_count,
            file_report.count,
            file_report.path,
        )
    return version


def read_rejected_files(version: Version) -> DataFrame:
    """Return the files rejected by a conversion, with the reason for each."""
    return version.read(SOURCE_FILES).where(F.isnotnull("fault")).drop("encoding")


def read_cells(version: Version, **labels: Column) -> DataFrame:
    """Read the converted files, returning one row per non-empty field.

    ``record_no`` and ``column_no`` are 1-based, and ``encoding`` is that of the source file.
    ``labels`` are extra columns derived from ``file_name``, evaluated once per file.
    """
    records = csv_files.read_csv_parts(
        version.layer.spark,
        version.path(CONVERTED_FILES),
        Dialect(**version.notes["dialect"]),
        details=version.read(SOURCE_FILES)
        .select("file_name", "encoding")
        .withColumns(labels),
    )
    cells = records.select("*", F.posexplode("cells").alias("place", "cell"))
    column_no = (F.col("place") + 1).alias("column_no")
    return cells.where(F.col("cell") != "").select(
        "file_name", *labels, "record_no", column_no, "encoding", "cell"
    )

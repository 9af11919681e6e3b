"""Distributed, record-level reading and writing of CSV files of any size and layout.

Each file is divided at line boundaries into splits (``pieces``) of a few megabytes, which tasks
read independently. A quoted field can contain a line break, so a task cannot know whether its split
starts at a record boundary or in the middle of a field. Reading therefore takes two passes (based
on Ge et al., "Speculative distributed CSV data parsing for big data analytics", SIGMOD 2019):

1. Decode every split and count its records for both possible initial states: outside and inside
   quotes. Merging these small results in order determines each file's encoding, each split's actual
   initial state and first record number, and any error.
2. Parse the splits of the valid files into records.

A large file is thus read in parallel without being loaded whole by any task, and an invalid file is
rejected before any of its records are emitted. A small file is a single split.
"""

import codecs
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions import csv
from tallyhouse.sources.dialects import (
    COMMA_UTF8,
    Dialect,
    detect_byte_order,
    reporting_unencodable_text,
)
from tallyhouse.sources.files import (
    Listing,
    FileStore,
    to_record_batches,
    split_batches_by_key,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.storage import Folder

PIECE_BYTES_SETTING = "spark.tallyhouse.csv.pieceBytes"
DEFAULT_PIECE_BYTES = 8 << 20
# Each record is stored as a single column value, so only records need a size limit.
RECORD_BYTES_SETTING = "spark.tallyhouse.csv.maxRecordBytes"
DEFAULT_RECORD_BYTES = 64 << 20
RECORDS_PER_PART = 250_000

UNCLOSED_QUOTE = "unclosed_quote"
NEVER_CLOSED = "a quoted field is never closed"

_RECORDS_PER_BATCH = 10_000
_CHARACTERS_PER_BATCH = 4 << 20
_SEARCH_BYTES = 64 << 10
# ``n_records`` and ``ends_in_quotes`` are indexed by initial state: outside quotes, then inside.
_SCAN_RESULT_SCHEMA = (
    "file_name string, size bigint, choice int, offset bigint, start bigint, stop bigint, "
    "n_records array<bigint>, ends_in_quotes array<boolean>, header string, "
    "fault string, reason string"
)
_SCANNED_FILE_SCHEMA = (
    "file_name string, size bigint, encoding string, header string, n_records bigint, "
    "fault string, reason string, pieces array<struct<"
    "start: bigint, stop: bigint, in_quotes: boolean, first_no: bigint, n_records: bigint>>"
)
_PART_FILE_PATTERN = r"(?s)\A(.*)/part-\d{9}\.csv\z"


@dataclass(frozen=True)
class CsvFiles:
    """CSV files that have been scanned by the first pass.

    ``files`` has one row per file, with its ``file_name``, ``size``, ``encoding``, ``n_records``
    and first record as ``header``. An invalid file has a ``reason`` and an error code in ``fault``:
    ``empty``, ``unreadable``, ``undecodable``, ``unclosed_quote`` or ``oversized_record``.
    """

    listing: Listing
    dialect: Dialect
    keep_empty: bool
    files: DataFrame

    @classmethod
    def scan(
        cls, listing: Listing, dialect: Dialect = COMMA_UTF8, keep_empty: bool = False
    ) -> "CsvFiles":
        """Validate the listed files in full. Empty lines are records only if ``keep_empty``."""
        conf = listing.files.sparkSession.conf
        split_bytes = int(conf.get(PIECE_BYTES_SETTING, str(DEFAULT_PIECE_BYTES)))
        max_record_bytes = int(
            conf.get(RECORD_BYTES_SETTING, str(DEFAULT_RECORD_BYTES))
        )
        parser = _RecordParser(dialect.separator, keep_empty)
        scanner = _FileScanner(
            listing.uri, dialect.encodings, parser, split_bytes, max_record_bytes
        )
        offsets = F.sequence(
            F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes)
        )
        splits_df = listing.files.select(
            "file_name", "size", F.explode(offsets).alias("offset")
        )
        scan_results_df = _map_partitions(
            splits_df.repartition(listing.n_tasks, "file_name", "offset"),
            scanner.examine,
            _SCAN_RESULT_SCHEMA,
        )
        partitioned_df = scan_results_df.repartition("file_name")
        sorted_df = partitioned_df.sortWithinPartitions("file_name", "choice", "offset")
        files_df = materialize(
            _map_partitions(sorted_df, scanner.settle, _SCANNED_FILE_SCHEMA)
        ).rows
        return cls(listing, dialect, keep_empty, files_df)

    def records(
        self, files: DataFrame | None = None, carried: Sequence[str] = ()
    ) -> DataFrame:
        """Return the raw text of each ``record`` in the valid files, with a 0-based ``record_no``.

        ``files`` may be a subset of the scanned files, with extra columns. ``file_name`` and the
        ``carried`` columns are passed through to every record of the file.
        """
        valid_df = (self.files if files is None else files).where(F.isnull("fault"))
        passthrough_col = F.struct("file_name", *carried).alias("own")
        splits_df = valid_df.select(
            passthrough_col, "file_name", "encoding", F.inline("pieces")
        )
        schema = (
            StructType([splits_df.schema["own"]])
            .add("record_no", "long")
            .add("record", "string")
        )
        parser = _RecordParser(self.dialect.separator, self.keep_empty)
        return (
            splits_df.repartition(self.listing.n_tasks, "file_name", "start")
            .mapInArrow(
                partial(_read_splits, uri=self.listing.uri, grammar=parser), schema
            )
            .select("own.*", "record_no", "record")
        )


def write_parts(records: DataFrame, folder: str, dialect: Dialect = COMMA_UTF8) -> int:
    """Write the ``cells`` of each ``file_name`` in ``record_no`` order and return the record count.

    As with Spark's own output, each file is written as a directory of numbered part files, so large
    files are written in parallel. The job fails if a character cannot be encoded.
    """
    output_dir = Folder(records.sparkSession, folder)
    output_dir.create()
    part_no = F.lpad(
        F.floor(F.col("record_no") / RECORDS_PER_PART).cast("string"), 9, "0"
    )
    line = F.concat(csv.format_record(F.col("cells"), dialect.separator), F.lit("\n"))
    counts_df = (
        records.select(
            F.concat("file_name", F.lit("/part-"), part_no, F.lit(".csv")).alias(
                "part"
            ),
            "record_no",
            line.alias("line"),
        )
        .repartition("part")
        .sortWithinPartitions("part", "record_no")
        .select("part", dialect.encodable(F.col("line")).alias("line"))
        .mapInArrow(
            partial(_write_lines, uri=output_dir.uri, encoding=dialect.encoding),
            "n bigint",
        )
    )
    with reporting_unencodable_text():
        return counts_df.agg(F.sum("n")).first()[0] or 0


def read_csv_parts(
    spark: SparkSession,
    folder: str,
    dialect: Dialect = COMMA_UTF8,
    details: DataFrame | None = None,
) -> DataFrame:
    """Read the output of ``write_parts`` as ``file_name``, ``record_no`` (1-based) and ``cells``.

    An unreadable part file fails the job, since skipping it would misnumber the other records.
    ``details`` has one row per ``file_name`` to read. Its columns are joined to the part files and
    passed through to the records, which avoids shuffling all of a large file into one task.
    """
    listing = Listing.of_folder(spark, folder).where(
        F.col("file_name").rlike(_PART_FILE_PATTERN)
    )
    parts = CsvFiles.scan(listing, dialect)
    logical_file_name = F.regexp_extract("file_name", _PART_FILE_PATTERN, 1)
    read_error = F.raise_error(
        F.format_string("cannot read %s: %s", "file_name", "reason")
    )
    record_count = F.when(F.isnull("fault"), F.col("n_records")).otherwise(read_error)
    running_total = F.sum(record_count).over(
        Window.partitionBy(logical_file_name).orderBy("file_name")
    )
    parts_df = parts.files.withColumns(
        {"whole": logical_file_name, "earlier": running_total - F.col("n_records")}
    )
    if details is None:
        parts_df = parts_df.withColumn(
            "details", F.struct(F.col("whole").alias("file_name"))
        )
    else:
        details_df = details.select(
            F.col("file_name").alias("whole"), F.struct("*").alias("details")
        )
        parts_df = parts_df.join(details_df, "whole")
    return parts.records(parts_df, ["details", "earlier"]).select(
        "details.*",
        (F.col("earlier") + F.col("record_no") + 1).alias("record_no"),
        csv.parse_record(F.col("record"), dialect.separator).alias("cells"),
    )


# ---------------------------------------------------------------------------------------------
# Executor-side code
# ---------------------------------------------------------------------------------------------


class _ReadError(Exception):
    """Raised when a file cannot be read. The arguments are the ``fault`` code and ``reason``."""

    def columns(self) -> dict[str, str]:
        return dict(zip(("fault", "reason"), self.args))


def _oversized_record_error(max_bytes: int) -> _ReadError:
    return _ReadError("oversized_record", f"a record is longer than {max_bytes} bytes")


class _RecordParser:
    """Parses complete lines into records. ``in_quotes`` means the text starts inside quotes."""

    def __init__(self, separator: str, keep_empty: bool):
        record_pattern = csv.record_pattern(separator)
        record_or_empty_pattern = rf"(?!\Z)({record_pattern}|)(?:\r?\n|\Z)"
        self._record = re.compile(
            record_or_empty_pattern if keep_empty else f"({record_pattern})"
        )
        self._unclosed = re.compile(csv.unclosed_quote_pattern(separator))

    def records(self, text: str, in_quotes: bool = False) -> Iterator[str]:
        """Return the records that start in ``text``."""
        matches = self._record.finditer('"' * in_quotes + text)
        return map(itemgetter(1), islice(matches, int(in_quotes), None))

    def ends_in_quotes(self, text: str, in_quotes: bool = False) -> bool:
        return bool(self._unclosed.match('"' * in_quotes + text))


class _LineReader:
    """Reads lines of text from an open file in a given encoding."""

    def __init__(self, file: pa.NativeFile, encoding: str):
        self._file, self.size = file, file.size()
        self._codec, self.first = detect_byte_order(encoding, file.read_at(4, 0))
        self._line_feed = "\n".encode(self._codec)

    def next_start(self, offset: int, max_search_bytes: int) -> int | None:
        """Return the first line start at or after ``offset``, or None if past the search limit."""
        if offset <= self.first or offset >= self.size:
            return min(max(offset, self.first), self.size)
        code_unit_size = len(self._line_feed)
        for position in range(
            (offset - 1) // code_unit_size * code_unit_size,
            offset + max_search_bytes,
            _SEARCH_BYTES,
        ):
            data = self._file.read_at(
                min(_SEARCH_BYTES, self.size - position), position
            )
            newline_index = data.find(self._line_feed)
            while newline_index > 0 and newline_index % code_unit_size:
                newline_index = data.find(self._line_feed, newline_index + 1)
            if newline_index >= 0 or position + len(data) >= self.size:
                start = (
                    position + newline_index + code_unit_size
                    if newline_index >= 0
                    else self.size
                )
                return start if start < offset + max_search_bytes else None
        return None

    def text(self, start: int, stop: int) -> str:
        try:
            return self._file.read_at(stop - start, start).decode(self._codec)
        except UnicodeDecodeError as error:
            raise _ReadError("undecodable", f"byte {start + error.start}") from None


@dataclass(frozen=True)
class _FileScanner:
    """Runs the first pass: scans each split, then merges the results per file."""

    uri: str
    encodings: tuple[str, ...]
    grammar: _RecordParser
    piece_bytes: int
    record_bytes: int

    def examine(self, pieces: Iterator[dict]) -> Iterator[dict]:
        """Yield a scan result for each split and candidate encoding."""
        store = FileStore(self.uri)
        for split in pieces:
            for encoding_index, encoding in enumerate(self.encodings):
                try:
                    result = self._examine(store, encoding, **split)
                except _ReadError as error:
                    result = error.columns()
                yield split | result | {"choice": encoding_index}
                if (
                    split["size"] <= self.piece_bytes
                    and result.get("fault") != "undecodable"
                ):
                    break

    def _examine(
        self, store: FileStore, encoding: str, file_name: str, size: int, offset: int
    ) -> dict:
        if not size:
            raise _ReadError("empty", "the file has no bytes")
        try:
            file = store.open(file_name)
        except (FileNotFoundError, PermissionError):
            raise _ReadError("unreadable", "the file cannot be opened") from None
        with file:
            reader = _LineReader(file, encoding)
            if reader.size != size:
                raise _ReadError("unreadable", "the file changed after it was listed")
            # A split contains the lines that start in its byte range, so it may be empty.
            start = stop = reader.next_start(offset, self.piece_bytes)
            if start is not None:
                stop = self._next_start(reader, offset + self.piece_bytes)
            text = "" if start is None else reader.text(start, stop)
            quote_states = (False, True) if offset else (False,)
            return {
                "start": start,
                "stop": stop,
                "n_records": [
                    sum(1 for _ in self.grammar.records(text, state))
                    for state in quote_states
                ],
                "ends_in_quotes": [
                    self.grammar.ends_in_quotes(text, state) for state in quote_states
                ],
                "header": None if offset else self._header(reader, text, stop),
            }

    def _next_start(self, lines: _LineReader, offset: int) -> int:
        if (start := lines.next_start(offset, self.record_bytes)) is None:
            raise _oversized_record_error(self.record_bytes)
        return start

    def _header(self, lines: _LineReader, text: str, stop: int) -> str | None:
        """Return the file's first record, reading past ``text`` in the rare case it is needed."""
        while True:
            header = next(self.grammar.records(text), None)
            if header is not None and not self.grammar.ends_in_quotes(header):
                return header
            if stop >= min(lines.size, self.record_bytes):
                return None
            stop = self._next_start(lines, 2 * stop)
            text = lines.text(lines.first, stop)

    def settle(self, findings: Iterator[dict]) -> Iterator[dict]:
        """Merge scan results, sorted by file, encoding and offset, into one row per file."""
        for (file_name, size), file_results in groupby(
            findings, itemgetter("file_name", "size")
        ):
            file_row = {"file_name": file_name, "size": size, "n_records": 0}
            decode_errors = []
            for encoding_index, encoding_results in groupby(
                file_results, itemgetter("choice")
            ):
                encoding, results = self.encodings[encoding_index], list(
                    encoding_results
                )
                if reasons := [
                    result["reason"]
                    for result in results
                    if result["fault"] == "undecodable"
                ]:
                    decode_errors.append(f"{reasons[0]} is not valid {encoding}")
                    continue
                file_row |= {"encoding": encoding, "header": results[0]["header"]}
                try:
                    file_row |= self._chain(results)
                except _ReadError as error:
                    file_row |= error.columns()
                break
            else:
                file_row |= {"fault": "undecodable", "reason": "; ".join(decode_errors)}
            yield file_row

    def _chain(self, findings: list[dict]) -> dict:
        """Propagate the quote state and running record count from each split to the next."""
        splits = []
        in_quotes = False
        n_records = 0
        last_split_stop = 0
        max_overflow_bytes = 0
        for result in findings:
            if result["fault"]:
                raise _ReadError(result["fault"], result["reason"])
            start, stop = result["start"], result["stop"]
            if in_quotes and start is not None:
                # A record belongs to the split it starts in, so extend that split to cover it.
                splits[-1]["stop"], max_overflow_bytes = stop, max(
                    max_overflow_bytes, start - last_split_stop
                )
            if count := result["n_records"][in_quotes]:
                split = {"start": start, "stop": stop, "in_quotes": in_quotes}
                splits.append(split | {"first_no": n_records, "n_records": count})
                n_records = n_records + count
                last_split_stop = stop
            in_quotes = result["ends_in_quotes"][in_quotes]
        if in_quotes:
            raise _ReadError(UNCLOSED_QUOTE, NEVER_CLOSED)
        if (
            max_overflow_bytes > self.record_bytes
            or n_records
            and findings[0]["header"] is None
        ):
            raise _oversized_record_error(self.record_bytes)
        return {"pieces": splits, "n_records": n_records}


def _map_partitions(rows: DataFrame, func, schema_ddl: str) -> DataFrame:
    """Apply a generator over row dicts to each partition of a file- or split-level DataFrame."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        return to_record_batches(results, arrow_schema)

    return rows.mapInArrow(map_batches, schema)


def _read_splits(
    batches: Iterator[pa.RecordBatch], uri: str, grammar: _RecordParser
) -> Iterator[pa.RecordBatch]:
    """Parse splits into records (second pass). Small files share a batch to reduce overhead."""
    store = FileStore(uri)
    for batch in batches:
        chunks, n_records, n_characters = [], 0, 0
        for row_index, split in enumerate(batch.drop_columns("own").to_pylist()):
            for first_record_no, records in _read_split(store, grammar, split):
                chunks.append((row_index, first_record_no, records))
                n_records += len(records)
                n_characters += sum(map(len, records))
                if (
                    n_records >= _RECORDS_PER_BATCH
                    or n_characters >= _CHARACTERS_PER_BATCH
                ):
                    yield _build_record_batch(batch["own"], chunks)
                    chunks, n_records, n_characters = [], 0, 0
        if chunks:
            yield _build_record_batch(batch["own"], chunks)


def _read_split(
    store: FileStore, grammar: _RecordParser, split: dict
) -> Iterator[tuple[int, list[str]]]:
    """Yield a split's records in bounded chunks, as (first record number, records) tuples."""
    with store.open(split["file_name"]) as file:
        text = _LineReader(file, split["encoding"]).text(split["start"], split["stop"])
    records = grammar.records(text, split["in_quotes"])
    end_record_no = split["first_no"] + split["n_records"]
    for first_record_no in range(split["first_no"], end_record_no, _RECORDS_PER_BATCH):
        expected_count = min(_RECORDS_PER_BATCH, end_record_no - first_record_no)
        if len(chunk := list(islice(records, expected_count))) < expected_count:
            raise OSError(f"{split['file_name']} changed while it was being read")
        yield first_record_no, chunk


def _build_record_batch(
    own: pa.Array, chunks: list[tuple[int, int, list[str]]]
) -> pa.RecordBatch:
    """Build an Arrow batch from (index into ``own``, first record number, records) chunks."""
    row_indices, first_record_nos, record_lists = zip(*chunks)
    chunk_sizes = np.array([len(records) for records in record_lists])
    record_no_offsets = np.array(first_record_nos) - (
        chunk_sizes.cumsum() - chunk_sizes
    )
    return pa.record_batch(
        {
            "own": own.take(np.repeat(row_indices, chunk_sizes)),
            "record_no": np.repeat(record_no_offsets, chunk_sizes)
            + np.arange(chunk_sizes.sum()),
            "record": pa.array(
                [record for records in record_lists for record in records], pa.string()
            ),
        }
    )


def _write_lines(
    batches: Iterator[pa.RecordBatch], uri: str, encoding: str
) -> Iterator[pa.RecordBatch]:
    store, n_written = FileStore(uri), 0
    for (part_path,), chunks in groupby(
        split_batches_by_key(batches, ["part"]), itemgetter(0)
    ):
        encoder = codecs.getincrementalencoder(encoding)()
        with store.create(part_path) as stream:
            for _, chunk in chunks:
                stream.write(
                    encoder.encode(
                        "".join(chunk["line"].to_numpy(zero_copy_only=False))
                    )
                )
                n_written += len(chunk)
    yield pa.record_batch({"n": [n_written]})

"""A merge-on-read Parquet table, updated by numbered merge steps.

Each merge writes only the changed rows, as a new part, and readers resolve the latest change per
key. A small commit file then commits the step and references all active parts, so neither merges
nor reads have to list the history. When there are too many parts, the newest are compacted into
one. An older part is rewritten only once the newer parts hold at least as many rows as it does, so
each row is rewritten a logarithmic number of times. Steps are idempotent: repeating a committed
step is a no-op, so a stream can stop at any point and safely replay the same batch.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import NoVersionError
from tallyhouse.operators.columns import create_empty_df
from tallyhouse.operators.selection import first_per_key, top_per_key
from tallyhouse.operators.sieve import BloomFilter
from tallyhouse.sources.storage import Folder, write_parquet

CHANGE_TYPES = INSERTED, UPDATED, DELETED = "inserted", "updated", "deleted"
UNCHANGED = "unchanged"
_COMMIT_FILE_TEMPLATE = "{:012d}.json"
_COMPACTED_PREFIX = "compacted/"

# Below this row count, a full shuffle is cheaper than Bloom-filtering for revised keys first.
MIN_SIFTED_ROWS = 500_000

# Restricts a read to a subset of the table. It must keep or drop all versions of a key together.
ScopeFilter = Callable[[DataFrame], DataFrame]


def differs(new: Column, old: Column) -> Column:
    """Update a stored row when any value differs, using null-safe comparison."""
    return new != old


def never(new: Column, old: Column) -> Column:
    """Never update a stored row, making the merge insert-only."""
    return F.lit(False)


class Part(NamedTuple):
    """A folder of change rows. At most ``revisions`` supersede older rows; the rest are inserts."""

    folder: str
    rows: int
    revisions: int


class Commit(NamedTuple):
    """A committed step: its change folder, its change counts and the active parts, newest first."""

    step: int
    folder: str
    counts: dict[str, int]
    parts: list[Part]


class KeyedTable:
    """A table with one row per ``key``, using null-safe key comparison.

    Files are sorted by ``cluster_by``, so a scope that filters on those columns can skip most row
    groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        cluster_by: Sequence[str] = (),
        max_parts: int = 16,
    ):
        self._spark = spark
        self._location = location
        self._records = Folder(spark, f"{location}/_published")
        self._known_commits = 0
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._values = [name for name in self._schema.names if name not in key]
        self._cluster_by = list(cluster_by or key)
        self._max_parts = max_parts

    def next_step(self) -> int:
        """Return the last committed step number plus one, or 0 for a new table."""
        return next((commit.step + 1 for commit in self._commits()), 0)

    def read(
        self, scope: ScopeFilter | None = None, through: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot as of step ``through``."""
        return self._combine(self._parts(through), scope)

    def read_marked(self, step: int) -> DataFrame:
        """Read the snapshot as of ``step``, with that step's ``change`` type for each row."""
        commit = next(self._commits(step), None)
        if not commit or commit.step != step:
            raise NoVersionError(f"{self._location} has no step {step}")
        latest_df = (
            self._last_changes(commit.parts)
            if commit.parts
            else self._scan([commit.folder])
        )
        change_type = F.when(F.col("step") == step, F.col("change")).otherwise(
            UNCHANGED
        )
        active_df = latest_df.where(F.col("change") != DELETED)
        return active_df.select(*self._schema.names, change_type.alias("change"))

    def changes(self, step: int, since: int | None = None) -> DataFrame:
        """Return the rows changed by ``step``, with their ``change`` type and ``previous`` values.

        With ``since``, return the changes of all steps from ``since`` to ``step``, inclusive.
        """
        first_step = step if since is None else since
        commits = list(
            takewhile(lambda commit: commit.step >= first_step, self._commits(step))
        )
        if not commits or commits[0].step != step:
            raise NoVersionError(f"{self._location} has no step {step}")
        return self._scan([commit.folder for commit in commits]).drop("step")

    def merge(
        self,
        step: int,
        source_df: DataFrame,
        against: DataFrame | None = None,
        replace_if: Callable[[Column, Column], Column] = differs,
        delete_missing: bool = False,
    ) -> dict[str, int]:
        """Upsert ``source_df``, which must have unique keys, and return counts by change type.

        ``against`` is the subset of the table to compare with, by default the whole table. It must
        contain every stored key that appears in ``source_df``. New keys are inserted. Existing
        keys are updated when ``replace_if`` is true for the structs of their new and old values.
        With ``delete_missing``, keys in that subset but not in ``source_df`` are deleted.

        A committed step is skipped based on its number alone, so new input needs a new number.
        """
        target_df = self.read() if against is None else against
        return self._commit(
            step, self._compare(source_df, target_df, replace_if, delete_missing)
        )

    def merge_first(
        self,
        step: int,
        source_df: DataFrame,
        order_by: Sequence[str],
        against: DataFrame,
        replace_if: Callable[[Column, Column], Column] = differs,
    ) -> dict[str, int]:
        """Like ``merge``, but deduplicate the source, keeping each key's first row by ``order_by``.

        A single shuffle both removes the duplicates and matches the stored rows.
        """
        incoming_df = self._typed(source_df).withColumn("_offered", F.lit(True))
        combined_df = incoming_df.union(
            self._typed(against).withColumn("_offered", F.lit(False))
        )
        stored_first = ["_offered", *order_by]
        window = Window.partitionBy(*self._key).orderBy(*stored_first)
        values = F.struct(*self._values)
        previous = F.col("previous")
        is_incoming = F.col("_offered")
        change_type = F.when(F.col("_rank") == 1, INSERTED).when(
            previous.isNotNull() & replace_if(values, previous), UPDATED
        )
        changes_df = (
            top_per_key(combined_df, self._key, stored_first, 2, "_rank")
            .withColumn("previous", F.lag(F.when(~is_incoming, values)).over(window))
            .where(is_incoming & change_type.isNotNull())
            .select(*self._key, *self._values, change_type.alias("change"), "previous")
        )
        return self._commit(step, changes_df)

    def append(self, step: int, source_df: DataFrame) -> dict[str, int]:
        """Insert ``source_df`` without checking for existing keys. Use for append-only tables."""
        aligned_df = source_df.unionByName(
            create_empty_df(self._spark, self._schema), allowMissingColumns=True
        )
        return self._commit(
            step, self._typed(aligned_df).withColumn("change", F.lit(INSERTED))
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            [F.col(field.name).cast(field.dataType) for field in self._schema]
        )

    def _commits(self, through: int | None = None) -> Iterator[Commit]:
        """Lazily yield the commits up to and including step ``through``, newest first."""
        self._known_commits = self._records.count_numbered(
            _COMMIT_FILE_TEMPLATE, self._known_commits
        )
        for index in reversed(range(self._known_commits)):
            commit = Commit(
                **json.loads(
                    self._records.read_text(_COMMIT_FILE_TEMPLATE.format(index))
                )
            )
            if through is None or commit.step <= through:
                yield commit._replace(parts=[Part(*part) for part in commit.parts])

    def _parts(self, through: int | None = None) -> list[Part]:
        return next((commit.parts for commit in self._commits(through)), [])

    def _commit(self, step: int, changes_df: DataFrame) -> dict[str, int]:
        if step < self.next_step():
            if (existing := next(self._commits(step), None)) and existing.step == step:
                return existing.counts
            raise ValueError(f"{self._location} is already past step {step}")

        folder = f"changes/{step:012d}-{uuid4().hex[:12]}"
        counts = write_parquet(
            changes_df.withColumn(
                "step", F.lit(step).cast("long")
            ).sortWithinPartitions(*self._cluster_by),
            f"{self._location}/{folder}",
            **{
                change_type: F.count_if(F.col("change") == change_type)
                for change_type in CHANGE_TYPES
            },
        ).metrics
        parts = self._parts()
        if counts["rows"]:
            parts.insert(
                0, Part(folder, counts["rows"], counts["rows"] - counts[INSERTED])
            )
        if len(parts) > self._max_parts:
            parts = self._compact(step, parts)
        commit_json = json.dumps(Commit(step, folder, counts, parts)._asdict())
        self._records.write_text(
            _COMMIT_FILE_TEMPLATE.format(self._known_commits), commit_json
        )
        return counts

    def _compact(self, step: int, parts: list[Part]) -> list[Part]:
        """Compact the newest two or more parts, stopping at one larger than all newer combined."""
        n_selected = 2
        while n_selected < len(parts) and parts[n_selected].rows <= sum(
            part.rows for part in parts[:n_selected]
        ):
            n_selected += 1
        newer_parts = parts[:n_selected]
        older_parts = parts[n_selected:]
        latest_df = self._last_changes(newer_parts)
        if not older_parts:
            latest_df = latest_df.where(F.col("change") != DELETED)
        folder = f"{_COMPACTED_PREFIX}{step:012d}-{uuid4().hex[:12]}"
        partitioned_df = latest_df.drop("previous").repartitionByRange(
            *self._cluster_by
        )
        clustered_df = partitioned_df.sortWithinPartitions(*self._cluster_by)
        result = write_parquet(clustered_df, f"{self._location}/{folder}")
        has_revisions = bool(older_parts) and any(
            part.revisions for part in newer_parts
        )
        return [
            Part(folder, result.count, result.count if has_revisions else 0),
            *older_parts,
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        value_schema = StructType([self._schema[name] for name in self._values])
        schema = (
            StructType(list(self._schema))
            .add("change", "string")
            .add("previous", value_schema)
        )
        reader = self._spark.read.schema(schema.add("step", "long"))
        return reader.parquet(*[f"{self._location}/{folder}" for folder in folders])

    def _last_changes(
        self, parts: Sequence[Part], scope: ScopeFilter | None = None
    ) -> DataFrame:
        """Return the latest change per key. Unrevised keys have one row and can skip the shuffle."""
        scope = scope or (lambda df: df)
        changes_df = self._scan([part.folder for part in parts])
        newest_first = [F.desc("step")]
        if not (revision_parts := [part for part in parts if part.revisions]):
            return scope(changes_df)
        if sum(part.rows for part in parts) < MIN_SIFTED_ROWS:
            return first_per_key(scope(changes_df), self._key, newest_first)
        revised_keys_df = scope(self._revisions(revision_parts)).select(self._key)
        bloom_filter = BloomFilter(
            revised_keys_df, sum(part.revisions for part in revision_parts)
        )
        deduplicated_df = first_per_key(
            scope(bloom_filter.passing(changes_df)), self._key, newest_first
        )
        return scope(bloom_filter.rest(changes_df)).unionByName(deduplicated_df)

    def _revisions(self, parts: Sequence[Part]) -> DataFrame:
        """Return the rows that may supersede older ones.

        This includes all compacted rows, since compaction can collapse a delete and a later insert
        into just the insert.
        """
        folders = [part.folder for part in parts]
        revisions_df = self._scan(folders).where(F.col("change") != INSERTED)
        if compacted_folders := [
            folder for folder in folders if folder.startswith(_COMPACTED_PREFIX)
        ]:
            revisions_df = revisions_df.union(self._scan(compacted_folders))
        return revisions_df

    def _combine(self, parts: Sequence[Part], scope: ScopeFilter | None) -> DataFrame:
        if not parts:
            return create_empty_df(self._spark, self._schema)
        active_df = self._last_changes(parts, scope).where(F.col("change") != DELETED)
        return active_df.select(self._schema.names)

    def _compare(
        self,
        source_df: DataFrame,
        target_df: DataFrame,
        replace_if: Callable[[Column, Column], Column],
        delete_missing: bool,
    ) -> DataFrame:
        def pack_values(df: DataFrame, alias: str) -> DataFrame:
            return df.select(
                *self._key, F.struct(*self._values).alias(f"_{alias}")
            ).alias(alias)

        join_condition = [
            F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in self._key
        ]
        new, old = F.col("_new"), F.col("_old")
        change_type = (
            F.when(old.isNull(), INSERTED)
            .when(new.isNull(), DELETED)
            .when(replace_if(new, old), UPDATED)
        )
        return (
            pack_values(self._typed(source_df), "new")
            .join(
                pack_values(target_df, "old"),
                join_condition,
                "full" if delete_missing else "left",
            )
            .select(
                *[
                    F.coalesce(f"new.{name}", f"old.{name}").alias(name)
                    for name in self._key
                ],
                *[F.coalesce(new, old)[name].alias(name) for name in self._values],
                change_type.alias("change"),
                old.alias("previous"),
            )
            .where(F.col("change").isNotNull())
        )

"""Training set sampling: weighted source mixing and uniform shuffling into shards."""

from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import join_skewed_group_stats
from tallyhouse.sources.scratch import materialize

# ---------------------------------------------------------------------------------------------
# Mixing by balanced sampling (Deville and Tillé, "Efficient balanced sampling: the cube method",
# Biometrika 2004)
# ---------------------------------------------------------------------------------------------

WORD = r"[^\x20\x09-\x0D]+"
# The flight phase stops at this many undecided documents, few enough to enumerate all outcomes.
LANDING_SIZE = 14
REPEATS_AT_ONCE = 100_000


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, capped at 2 epochs."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = plan_mix(
        documents, assign_round_robin_weights(documents), budget=1.5, max_epochs=2
    )
    return expand_mix_plan(plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def expand_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a ``plan_mix`` result to one row per input row, recomputing ``taken`` for each.

    Duplicates are distributed across tasks in chunks, so a heavily duplicated row causes no skew.
    """
    n_rows = F.col("n_rows")
    chunk_start = F.col("first")
    duplicates = (
        plan.where(n_rows > 1)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), n_rows, F.lit(REPEATS_AT_ONCE)))
        )
        .repartition("fingerprint", "first")
        .withColumn("last", F.least(chunk_start + REPEATS_AT_ONCE - 1, n_rows))
        .withColumn("repeat", F.explode(F.sequence("first", "last")))
        .select(plan.columns)
    )
    expanded = plan.where(n_rows == 1).unionByName(duplicates)
    return expanded.withColumn("taken", F.col("copies") * F.col("size")).drop("n_rows")


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign the ``cycle`` weights round-robin to sources in code point order, nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.array(*[F.lit(float(value)) for value in cycle])[
        source_index % len(cycle)
    ]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_documents(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Return each input row, with all its columns, as many times as ``plan_mix`` samples it."""
    plan = plan_mix(docs, weights, budget, max_epochs, seed)
    sampled = plan.where(F.col("copies") > 0).select("fingerprint", "doc_id", "copies")
    # Pack the row into a struct to avoid column name collisions with the plan.
    keyed_docs = docs.select(
        F.xxhash64("doc_id", "source", "text", F.isnull("text")).alias("fingerprint"),
        F.struct("*").alias("row"),
    )
    return (
        keyed_docs.join(sampled, "fingerprint")
        .where(F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
        .select(F.inline(F.array_repeat("row", F.col("copies"))))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int = 0,
    block_size: int = 2048,
) -> DataFrame:
    """Compute how many copies of each document to sample so that sources match their ``weights``.

    A total of ``budget`` times the corpus word count is allocated to sources by ``weight``. Each
    ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is
    redistributed to the other sources by weight. A document is sampled once per full epoch in its
    source's target, and once more with probability equal to the fractional remainder. The cube
    method balances those draws so that each source's word and document counts match their expected
    values. It runs on blocks of about ``block_size`` documents, then repeatedly on the documents
    left undecided, until a single small block remains.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and
    ``taken`` (words, including repeats). The result depends on ``seed``, not on the partitioning.

    Null text has zero words, and a null source is treated as a regular source. Sources with no
    positive weight or no words contribute nothing. Rows with the same id (null-safe), source and
    text share a ``fingerprint`` and one plan row; ``n_rows`` counts them, and each is sampled
    ``copies`` times. Documents are never split, so one very long text can leave its source off
    target by up to half its length. Other columns are ignored, and empty input produces empty
    output.
    """
    fan_in = block_size // LANDING_SIZE
    if fan_in < 2:
        raise ValueError(f"block_size must be at least {2 * LANDING_SIZE}")
    units = materialize(
        docs.groupBy(
            F.xxhash64("doc_id", "source", "text", F.isnull("text")).alias(
                "fingerprint"
            ),
            "doc_id",
            "source",
            F.xxhash64("source").alias("stratum"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
            .cast("long")
            .alias("size"),
        ).agg(F.count("*").alias("n_rows"))
    ).rows
    stratum_weights = weights.groupBy(F.xxhash64("source").alias("stratum")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        units.groupBy("stratum")
        .agg(
            F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
            F.count("*").alias("n_units"),
        )
        .join(stratum_weights, "stratum", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0))),
        words=F.coalesce(F.sum("source_size"), F.lit(0)),
        most_units=F.coalesce(F.max("n_units"), F.lit(0)),
    )

    words_per_weight = _solve_words_per_weight(
        sources.rows, budget * sources.metrics["words"], max_epochs
    )
    targets = sources.rows.select(
        "stratum",
        "source_size",
        "n_units",
        F.least(
            F.col("weight") * words_per_weight, F.col("source_size") * float(max_epochs)
        ).alias("target"),
    )
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    pending = join_skewed_group_stats(units, targets, "stratum", "n_units").withColumns(
        {"copies": epochs, "n_blocks": F.ceil(F.col("n_units") / block_size)}
    )

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.drop_columns("block").sort_by("fingerprint")
        n_blocks = block["n_blocks"][0].as_py()
        min_fingerprint = block["fingerprint"][0].as_py()
        rng = np.random.default_rng([seed % 2**64, n_blocks, min_fingerprint % 2**64])
        expected_copies = block["copies"].to_numpy()
        n_rows = block["n_rows"].to_numpy()
        balancing_vars = np.array([n_rows, n_rows * block["size"].to_numpy()], float)
        probs = run_cube_flight_phase(expected_copies % 1, balancing_vars, rng)
        if n_blocks == 1:
            probs = land(probs, balancing_vars, rng)
        copies = pa.array(np.floor(expected_copies) + probs)
        return block.set_column(
            block.schema.get_field_index("copies"), "copies", copies
        )

    n_rounds = 1
    while block_size * fan_in ** (n_rounds - 1) < sources.metrics["most_units"]:
        n_rounds += 1
    is_decided = F.col("copies") == F.floor("copies")
    decided_dfs = []
    for _ in range(n_rounds):
        round_df = materialize(
            pending.withColumn(
                "block", F.pmod(F.xxhash64("fingerprint", F.lit(seed)), "n_blocks")
            )
            .groupBy("stratum", "block")
            .applyInArrow(sample_block, pending.schema.toNullable())
        ).rows
        decided_dfs.append(round_df.where(is_decided))
        pending = round_df.where(~is_decided).withColumn(
            "n_blocks", F.ceil(F.col("n_blocks") / fan_in)
        )

    copies = F.col("copies").cast("int")
    return reduce(DataFrame.unionByName, decided_dfs).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies,
        (copies * F.col("size") * F.col("n_rows")).alias("taken"),
        "n_rows",
        "fingerprint",
    )


def _solve_words_per_weight(
    sources: DataFrame, words: float, max_epochs: float
) -> float:
    """Return the words per unit of weight at which the capped targets sum to ``words``.

    This is water-filling: sources reach their caps in ascending order of cap / weight. For each
    source, assuming that all earlier ones are capped gives a lower bound on the solution, and the
    largest bound is exact. If the caps sum to less than ``words``, every source reaches its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    # These unpartitioned windows only sort one row per source.
    cap_ratio_asc = Window.orderBy(cap / F.col("weight"), "stratum")
    cap_ratio_desc = Window.orderBy(
        (cap / F.col("weight")).desc(), F.col("stratum").desc()
    )
    remaining_words = words - (F.sum(cap).over(cap_ratio_asc) - cap)
    lower_bounds = sources.where(F.col("weight") > 0).select(
        (remaining_words / F.sum("weight").over(cap_ratio_desc)).alias("level")
    )
    return lower_bounds.agg(F.max("level")).first()[0] or 0.0


def run_cube_flight_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, preserving their expected values.

    ``balancing_vars`` holds each unit's document and word counts, and ``balancing_vars @ probs``
    is also preserved. For any three units, the cross product of those two rows is a direction that
    changes neither total. Each triple takes an unbiased random step forward or backward along it,
    far enough to decide one unit. All disjoint triples are updated in one vectorized step.
    """
    probs = probs.copy()
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    if len(undecided) <= LANDING_SIZE:
        return probs
    # Group units by length, since a long document's probability barely changes when grouped with
    # two short ones. Reserve a range of lengths so the landing phase can offset the last two units.
    lengths = balancing_vars[1, undecided] * rng.uniform(0.8, 1.2, len(undecided))
    reserved = (
        (2 * np.arange(LANDING_SIZE - 2) + 1) * len(undecided) // (2 * LANDING_SIZE - 4)
    )
    active = np.delete(undecided[np.argsort(-lengths, kind="stable")], reserved)
    while n_triples := len(active := active[probs[active] % 1 > 0]) // 3:
        triples = active[: 3 * n_triples].reshape(-1, 3)
        doc_counts, word_counts = balancing_vars[:, triples]
        direction = np.cross(doc_counts, word_counts)
        is_collinear = ~direction.any(axis=1)
        direction[is_collinear] = np.cross(doc_counts[is_collinear], [0.0, 0.0, 1.0])

        current = probs[triples]
        magnitude = np.abs(direction)
        with np.errstate(divide="ignore"):
            forward = (np.where(direction > 0, 1 - current, current) / magnitude).min(
                axis=1
            )
            backward = (np.where(direction > 0, current, 1 - current) / magnitude).min(
                axis=1
            )
        step = np.where(
            rng.random(n_triples) * (forward + backward) < backward, forward, -backward
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < 1e-9, updated.round(), updated
        )
    return probs


def land(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the cube method's landing phase, rounding the remaining probabilities to 0 or 1.

    All outcomes are enumerated and filtered, first to those within 5% of the mean document length
    of the lowest word count error, then to those within 0.5 of the lowest document count error.
    One is sampled in proportion to its likelihood under independent draws.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    undecided_probs = probs[undecided]
    outcomes = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    doc_counts, word_counts = balancing_vars
    for counts, tolerance in (
        (word_counts, word_counts.sum() / doc_counts.sum() / 20),
        (doc_counts, 0.5),
    ):
        error = np.abs(((outcomes - undecided_probs) * counts[undecided]).sum(axis=1))
        outcomes = outcomes[error <= error.min() + tolerance]
    likelihood = np.where(outcomes, undecided_probs, 1 - undecided_probs).prod(axis=1)
    rounded = probs.copy()
    rounded[undecided] = outcomes[
        rng.choice(len(outcomes), p=likelihood / likelihood.sum())
    ]
    return rounded


# ---------------------------------------------------------------------------------------------
# Uniform sharding (Gustedt, "Efficient sampling of random permutations", J. Discrete Algorithms
# 2008)
# ---------------------------------------------------------------------------------------------

CELLS_PER_TASK = 8
# A sender is an input split of up to this many consecutive rows from one file.
SENDER_ROWS = 1 << 20


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 40 evenly sized shards."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(documents, n_shards=40, stored=True).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shuffle_into_shards(
    rows: DataFrame, n_shards: int, seed: int = 0, stored: bool = False
) -> DataFrame:
    """Assign each row a ``shard`` and a gapless ``slot`` using a uniform random permutation.

    Shard sizes differ by at most one row. Each shard is split into cells of consecutive slots, so
    no task sorts a whole shard. The number of rows that each input split (sender) sends to each
    cell is sampled from its exact distribution under a uniform permutation. Each sender randomly
    assigns its rows to fill those quotas, the rows are shuffled once, and each cell permutes the
    rows it receives.

    Senders are row ranges in Parquet files rather than Spark partitions, whose boundaries can
    change when an executor is lost. The input is therefore materialized first, unless ``stored``
    indicates that it is an unfiltered table already on disk. The result is deterministic for the
    same files, number of shuffle partitions and ``seed``.

    Column values are never inspected, so nulls, long texts and duplicates need no special handling.
    Existing ``shard`` and ``slot`` columns are replaced, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    if not stored:
        rows = materialize(rows).rows
    metadata = rows.metadataColumn("_metadata")
    file = F.struct(
        metadata["file_path"], F.xxhash64(metadata["file_path"]).alias("key")
    ).alias("file")
    # Collects one row per file, comparable to the file listing Spark already keeps on the driver.
    file_stats = sorted(
        rows.groupBy(file).agg(F.count("*"), F.max(metadata["row_index"]) + 1).collect()
    )
    if any(row_count != file_length for _, row_count, file_length in file_stats):
        raise ValueError("rows that are filtered do not count as stored")
    sender_sizes, first_sender_by_file = [], {}
    for (_, key), file_length, _ in file_stats:
        first_sender_by_file[key] = len(sender_sizes)
        sender_sizes += [
            min(SENDER_ROWS, file_length - start)
            for start in range(0, file_length, SENDER_ROWS)
        ]
    sender_sizes = np.array(sender_sizes)

    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells_per_shard = -(-CELLS_PER_TASK * n_tasks // n_shards)

    def assign_cells(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        shard_sizes = (sender_sizes.sum() + np.arange(n_shards)[::-1]) // n_shards
        bounds = (
            shard_sizes[:, None] * np.arange(cells_per_shard + 1) // cells_per_shard
        )
        cell_sizes = np.diff(bounds).ravel()
        first_slots = bounds[:, :-1].ravel()

        @lru_cache(maxsize=1)
        def sample_destination_cells(sender: int) -> np.ndarray:
            quotas = sample_shuffle_matrix_row(sender_sizes, cell_sizes, sender, seed)
            rng = np.random.default_rng([seed % 2**64, 1, sender])
            return rng.permutation(np.repeat(np.arange(len(quotas)), quotas))

        for file_keys, row_indices in batches:
            split_indices, offsets = np.divmod(row_indices.to_numpy(), SENDER_ROWS)
            unique_keys, inverse = np.unique(file_keys.to_numpy(), return_inverse=True)
            sender_ids = (
                np.array([first_sender_by_file[key] for key in unique_keys])[inverse]
                + split_indices
            )
            cells = np.empty(len(offsets), np.int32)
            for sender in np.unique(sender_ids):
                sender_mask = sender_ids == sender
                cells[sender_mask] = sample_destination_cells(sender)[
                    offsets[sender_mask]
                ]
            columns = {
                "task": cells % n_tasks,
                "shard": cells // cells_per_shard,
                "first_slot": first_slots[cells],
                "serial": sender_ids * SENDER_ROWS + offsets,
            }
            yield pa.record_batch(columns).to_struct_array()

    cell_udf = F.arrow_udf(
        assign_cells, "task int, shard int, first_slot long, serial long"
    )
    cell_window = Window.partitionBy("task", "shard", "first_slot").orderBy(
        F.xxhash64(F.lit(seed), "serial"), "serial"
    )
    slot = F.col("first_slot") + F.row_number().over(cell_window) - 1
    return (
        rows.select(
            F.struct("*").dropFields("shard", "slot").alias("row"),
            cell_udf(F.xxhash64(metadata["file_path"]), metadata["row_index"]).alias(
                "cell"
            ),
        )
        .select("row", "cell.*")
        .repartitionById(n_tasks, "task")
        .select("row.*", "shard", slot.alias("slot"))
    )


def sample_shuffle_matrix_row(
    sender_sizes: np.ndarray, receiver_sizes: np.ndarray, sender: int, seed: int
) -> np.ndarray:
    """Sample one row of the sender-by-receiver count matrix of a uniform shuffle.

    The sizes are the matrix's row and column sums. The sender range is bisected repeatedly, and
    receiver capacity is split between the halves by a hypergeometric draw seeded with the range
    bounds. Each task can thus compute its own row of the same matrix without materializing it.
    """
    low, high = 0, len(sender_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % 2**64, 0, low, high])
        lower_counts = draw_hypergeometric(
            receiver_sizes, sender_sizes[low:middle].sum(), rng
        )
        if sender < middle:
            high, receiver_sizes = middle, lower_counts
        else:
            low = middle
            receiver_sizes = receiver_sizes - lower_counts
    return receiver_sizes


def draw_hypergeometric(
    population: np.ndarray, n: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-category counts for ``n`` items drawn from ``population`` without replacement.

    NumPy's multivariate hypergeometric sampler is limited to a billion items. This version has no
    such limit: it selects each item with equal probability, then corrects any surplus or shortfall
    the same way until exactly ``n`` are selected. Every step treats all items symmetrically, so
    every subset of size ``n`` is equally likely.
    """
    drawn = np.zeros_like(population)
    while shortfall := n - drawn.sum():
        pool = population - drawn if shortfall > 0 else drawn
        drawn = drawn + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return drawn

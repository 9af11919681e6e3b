"""Connected components by iterative graph contraction.

Each iteration relabels every node with the lowest-ranked of itself and its neighbors, in a
pseudo-random order, and merges nodes with the same label. The graph shrinks by a constant factor
regardless of topology, so a path of length n takes O(log n) progressively smaller iterations. See
Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.storage import WriteResult


def to_undirected_edges(pairs_df: DataFrame) -> DataFrame:
    """Convert ``(a, b)`` pairs to deduplicated edges with ``a < b``, dropping self-loops."""
    edges_df = pairs_df.where(F.col("a") != F.col("b"))
    return edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def connected_components(edges: WriteResult) -> DataFrame:
    """Map each ``node`` in the ``(a, b)`` edges to a ``component``, identified by a member node."""
    label_mappings = [_relabel_to_neighbours(edges.rows, seed=0)]
    while (edges := materialize(_contract_edges(edges.rows, label_mappings[-1]))).count:
        label_mappings.append(
            _relabel_to_neighbours(edges.rows, seed=len(label_mappings))
        )

    components_df = label_mappings.pop()
    for mapping_df in reversed(label_mappings):
        final_labels_df = components_df.toDF("component", "_final")
        components_df = mapping_df.join(final_labels_df, "component", "left").select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return components_df


def _relabel_to_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("a", "b")
    ]
    mapping_df = (
        edges_df.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*ranked_endpoints).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["name"].alias("component"))
    )
    return materialize(mapping_df).rows


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined_df = edges_df.join(mapping_df.toDF(endpoint, "component"), endpoint)
        edges_df = joined_df.withColumn(endpoint, F.col("component")).drop("component")
    return to_undirected_edges(edges_df)

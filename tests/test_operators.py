"""Test the generic operators against plain Python, with and without hot-key splitting."""

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import MissingColumnsError
from tallyhouse.operators import slicing
from tallyhouse.operators import ordered as scans
from tallyhouse.operators.columns import require_columns
from tallyhouse.operators.components import connected_components, to_undirected_edges
from tallyhouse.operators.nearest import find_previous_greater
from tallyhouse.operators.ordered import OrderedRows, exact_median
from tallyhouse.operators.recurrences import clamped_recurrence, linear_recurrence
from tallyhouse.operators.selection import first_per_key, latest_per_key
from tallyhouse.operators.sieve import BloomFilter
from tallyhouse.sources.scratch import materialize
from tests.brute_force import group_rows
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    table,
    to_sorted_tuples,
)

SCHEMA = "key string, at int, value bigint, other bigint"


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = Random(1)
    return [
        {
            "key": rng.choice(["hot"] * 6 + [None] * 2 + [f"cold {rng.randrange(40)}"]),
            "at": i,
            "value": (
                rng.randint(-9, 9) if rng.random() < 0.5 and i // 100 != 3 else None
            ),
            "other": rng.randint(-9, 9),
        }
        for i in range(800)
    ]


@pytest.fixture(params=["whole", "cut"])
def ordered(request, spark, rows):
    if request.param == "cut":
        request.getfixturevalue("small_slices")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = OrderedRows.of(table(spark, SCHEMA, rows), ["key"], ["at"])
        assert (result.cut_count > 0) == (request.param == "cut")
        yield result


def test_scans(ordered, rows):
    value = F.col("value")
    scanned = ordered.scan(
        position=scans.running_row_number(),
        running_sum=scans.running_sum(value),
        running_max=scans.running_max(value),
        previous=scans.previous_non_null(value),
        filled=scans.forward_fill(value),
        next=scans.next_non_null(value),
        total=scans.key_total(value),
        lowest=scans.key_min(value),
    )
    expected = []
    for group in group_rows(rows, "key").values():
        for index, row in enumerate(group):
            preceding, running, following, all_values = (
                [other["value"] for other in frame if other["value"] is not None]
                for frame in (
                    group[:index],
                    group[: index + 1],
                    group[index + 1 :],
                    group,
                )
            )
            window_values = {
                "position": index + 1,
                "running_sum": sum(running) if running else None,
                "running_max": max(running, default=None),
                "previous": preceding[-1] if preceding else None,
                "filled": running[-1] if running else None,
                "next": following[0] if following else None,
                "total": sum(all_values) if all_values else None,
                "lowest": min(all_values, default=None),
            }
            expected.append(row | window_values)
    assert_same_rows(scanned.rows, expected)


def test_recurrences_propagate_state_across_empty_slices(ordered, rows):
    non_null_rows = ordered.where(F.isnotnull("value"))
    value, other = F.col("value"), F.col("other")
    expected_linear, expected_clamped = [], []
    for group in group_rows(
        [row for row in rows if row["value"] is not None], "key"
    ).values():
        linear_state, clamped_state = 0.0, 0
        for row in group:
            linear_state = row["value"] / 10 * linear_state + row["other"]
            clamped_state = min(max(clamped_state, row["value"]), row["other"] + 9)
            expected_linear.append(row | {"state": linear_state})
            expected_clamped.append(row | {"state": clamped_state})
    assert_same_rows(
        linear_recurrence(non_null_rows, "state", value / 10, other).rows,
        expected_linear,
    )
    assert_same_rows(
        clamped_recurrence(non_null_rows, "state", value, other + 9).rows,
        expected_clamped,
    )


def test_find_previous_greater(ordered, rows):
    matches_df = find_previous_greater(
        ordered, F.isnull("value"), F.col("other"), F.array("at")
    )
    expected = []
    for group in group_rows(rows, "key").values():
        for index, probe in enumerate(group):
            candidates = [row for row in group[:index] if row["value"] is not None]
            greater = [row["at"] for row in candidates if row["other"] > probe["other"]]
            if probe["value"] is None and greater:
                expected.append({"probe": [probe["at"]], "match": greater[-1:]})
    assert_same_rows(matches_df, expected)


def test_exact_median(spark, rows, small_slices):
    non_null_rows = [row for row in rows if row["value"] is not None]
    expected = [
        {
            "key": key,
            "total": len(group),
            "median": statistics.median(r["value"] for r in group),
        }
        for (key,), group in group_rows(non_null_rows, "key").items()
    ]
    assert_same_rows(
        exact_median(table(spark, SCHEMA, rows), ["key"], "value"), expected
    )


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    groups = [range(0, 600), range(1000, 1300), range(2000, 2002)]
    pairs = [(node, node + 1) for node in groups[0][:-1]]
    pairs += [(1299, node) for node in groups[1]] + [(2000, 2001), (2001, 2000)]
    edges = materialize(to_undirected_edges(table(spark, "a bigint, b bigint", pairs)))
    components_df = (
        connected_components(edges).groupBy("component").agg(F.collect_list("node"))
    )
    actual = sorted(
        sorted(nodes)
        for component, nodes in to_sorted_tuples(components_df)
        if component in nodes
    )
    assert actual == [list(group) for group in groups]


def test_selection_treats_null_keys_as_equal(spark):
    df = table(spark, "key string, at int", [(None, 2), (None, 1), (None, 2), ("a", 5)])
    assert to_sorted_tuples(first_per_key(df, ["key"], ["at"])) == [("a", 5), (None, 1)]
    assert to_sorted_tuples(latest_per_key(df, ["key"], "at")) == [
        ("a", 5),
        (None, 2),
        (None, 2),
    ]


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="amount, currency"):
        require_columns(spark.range(1), ["amount", "id", "currency"], "a statement")


def make_skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    return spark.range(300_000).select(key.alias("key"), F.lit(0).alias("at"), "id")


def test_hot_key_is_split_when_all_timestamps_tie(spark, small_slices):
    ordered = OrderedRows.of(make_skewed_df(spark), ["key"], ["at", "id"])
    max_slice_rows = (
        ordered.sliced.groupBy(*ordered.slice_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < 300_000 / 25


def test_plan_stays_small_with_thousands_of_split_points(spark, small_slices):
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        ordered = OrderedRows.of(make_skewed_df(spark), ["key"], ["at", "id"])
    numbered_df = ordered.scan(position=scans.running_row_number()).rows.where(
        F.col("key") == -1
    )
    assert ordered.cut_count > 4000
    assert len(get_physical_plan(numbered_df)) < 30_000
    assert numbered_df.where(F.col("position") != F.col("id") / 3 + 1).isEmpty()


def test_split_point_count_is_capped(spark, small_slices, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_CUTS", 20)
    assert 0 < OrderedRows.of(make_skewed_df(spark), ["key"], ["id"]).cut_count <= 20


def test_null_safe_join_to_aggregate_allows_aqe_skew_join(spark):
    skewed_df = make_skewed_df(spark)
    totals_df = skewed_df.groupBy("key").agg(F.sum("id").alias("total"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        join_condition = F.col("own.key").eqNullSafe(F.col("totals.key"))
        joined_df = skewed_df.alias("own").join(
            totals_df.alias("totals"), join_condition, "left"
        )
        assert joined_df.toArrow().num_rows == 300_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("n_keys, most_others", [(500, 100), (0, 4500)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, n_keys, most_others):
    ids = [None, *range(1, 5000)]
    df = table(spark, "id bigint", zip(ids))
    bloom_filter = BloomFilter(table(spark, "id int", zip(ids[::10])), n_keys)
    matched = to_sorted_tuples(bloom_filter.passing(df))
    unmatched = to_sorted_tuples(bloom_filter.rest(df))
    assert set(zip(ids[::10])) <= set(matched) and len(matched) <= 500 + most_others
    assert len(matched + unmatched) == len(ids) and set(matched + unmatched) == set(
        zip(ids)
    )

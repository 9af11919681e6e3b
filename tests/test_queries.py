"""Test each query that has an exact result against its reference SQL or a brute-force version."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.ledger.categories import recategorize
from tallyhouse.operators.slicing import MIN_SLICE_ROWS_SETTING
from tallyhouse.sources.scratch import scratch_scope
from tests import inputs
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    records,
    watching_writes,
)

# Streaming queries write from their own sessions, which inherit this setting.
TEST_CASE_SETTING = "spark.tallyhouse.testCase"
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since each spends most of its time in query planning.

    On the edge-case tables (`awkward_dir`), keys with more than a few rows are split as hot keys
    would be on a cluster, and the physical plan of every intermediate write is captured.
    """
    data_dirs = {
        dataset: request.getfixturevalue(dataset)
        for dataset in ("small_dir", "awkward_dir")
    }
    write_plans = defaultdict(list)

    def capture_plan(df) -> None:
        if name := df.sparkSession.conf.get(TEST_CASE_SETTING, None):
            write_plans[name, "awkward_dir"].append(get_physical_plan(df))

    def run_query(name: str, dataset: str) -> tuple[str, list[dict]]:
        session = spark
        if dataset == "awkward_dir":
            session = spark.newSession()
            session.conf.set(MIN_SLICE_ROWS_SETTING, "4")
            session.conf.set(TEST_CASE_SETTING, name)
        with scratch_scope():
            result_df = QUERIES[name](session, data_dirs[dataset])
            return "".join(
                [*write_plans[name, dataset], get_physical_plan(result_df)]
            ), records(result_df)

    selected_items = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    with watching_writes(capture_plan), ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


def test_long_rule_list_is_applied_in_multiple_passes(spark, awkward_dir):
    rules_df = spark.read.parquet(f"{awkward_dir}/category_rules.parquet")
    categorized_df = recategorize(
        inputs.load_transactions(spark, awkward_dir), rules_df, rules_per_pass=4
    )
    assert_same_rows(
        categorized_df, run_reference_sql("recategorize_by_rules", awkward_dir)
    )

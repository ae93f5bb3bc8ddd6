"""Plan shape: built-in expressions on the hot paths, no all-pairs joins, pruned scans."""

import re

import pytest

from segwatch.plans.catalog import JOBS

SKETCH_JOBS = {"approx_frequent_plates"}
BROADCAST_LOOKUPS = {"fines_with_tariff"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_row_python_and_no_all_pairs(spark, data_root, name):
    if name in SKETCH_JOBS:
        pytest.skip("uses an Arrow-batched sketch by design")
    plan = plan_text(JOBS[name](spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    if name not in BROADCAST_LOOKUPS:
        assert "BroadcastNestedLoopJoin" not in plan


def test_sketch_runs_on_arrow_batches(spark, data_root):
    plan = plan_text(JOBS["approx_frequent_plates"](spark, f"{data_root}/sf0.001"))
    assert "MapInPandas" in plan or "MapInArrow" in plan
    assert "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_text(JOBS["window_counts"](spark, f"{data_root}/sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("timestampType" not in s and "key:" not in s for s in schemas)


def test_result_jobs_push_topic_filter(spark, data_root):
    plan = plan_text(JOBS["vehicle_results"](spark, f"{data_root}/sf0.001"))
    assert "PushedFilters" in plan and "topic" in plan.split("PushedFilters")[1][:300]


def test_pair_join_is_keyed_on_time_bucket(spark, data_root):
    plan = plan_text(JOBS["assess_pairs"](spark, f"{data_root}/sf0.001"))
    assert re.search(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin) \[plate#\d+, _bucket#\d+L?, _salt#\d+L?\]", plan), plan[:2000]

"""Steps whose rows are used several times work them out once."""

import pytest

from segwatch.operators.matching import lifo_matches
from segwatch.plans.enforcement import late_pairs_backfill
from segwatch.plans.insights import watermark_tradeoff
from tests.helpers import T0, detection, messages


@pytest.fixture
def archive(spark, scratch):
    values = [detection("X-1", "A", T0), detection("X-2", "A", T0 + 3_600_000), detection("X-1", "B", T0 + 90_000), detection("X-2", "B", T0 + 3_690_000)]
    late = messages(spark, [*values, detection("X-1", "B", T0 + 95_000)])
    late.write.parquet(f"{scratch}/radar_messages.parquet")
    return str(scratch)


def test_late_detections_are_found_in_one_pass_over_the_messages(spark, archive):
    pairs = late_pairs_backfill(spark, archive)
    assert not [f for f in pairs.inputFiles() if "radar_messages" in f]
    assert [(r.plate, r.ts_ms_b - T0) for r in pairs.collect()] == [("X-1", 95_000)]


def test_tolerances_are_compared_in_one_pass_over_the_messages(spark, archive):
    found = watermark_tradeoff(spark, archive, minutes=(15,))
    assert not [f for f in found.inputFiles() if "radar_messages" in f]
    assert [r.pairs_at_risk for r in found.collect()] == [1]


def test_matching_orders_detections_once(spark, scratch):
    for name, ts, times in (("entries", "ts_ms_a", [1, 5]), ("exits", "ts_ms_b", [7, 9])):
        spark.createDataFrame([("X-1", t) for t in times], f"plate string, {ts} long").write.parquet(f"{scratch}/{name}")
    matches = lifo_matches(spark.read.parquet(f"{scratch}/entries"), spark.read.parquet(f"{scratch}/exits"), 1000)
    assert not [f for f in matches.inputFiles() if "/entries/" in f or "/exits/" in f]
    assert sorted((r.ts_ms_a, r.ts_ms_b) for r in matches.collect()) == [(1, 9), (5, 7)]

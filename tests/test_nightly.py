"""Stored pairs that grow day by day, and notices with their proof."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from segwatch.operators.decode import decode_detections
from segwatch.plans import enforcement
from segwatch.plans.detections import detection_ingest
from segwatch.plans.nightly import PairTable, notices_of, penalty_notices, write_notices
from segwatch.sources.runs import RunTables
from segwatch.sources.tables import radar_messages
from tests.helpers import T0, detection, messages

DAY = 86_400_000


def told(spark, rows):
    """Messages (plate, sensor, event ms after T0, arrival ms after T0)."""
    return messages(spark, [detection(p, s, T0 + t) for p, s, t, _ in rows], sent_ms=[T0 + at for *_, at in rows])


# The exit of B comes two days late, that of C just after midnight; A's entry is sent again.
TOLD = [
    ("A", "A", 0, 0), ("A", "B", 60_000, 61_000), ("A", "A", 0, DAY + 5),
    ("B", "A", 1000, 1000), ("B", "B", 90_000, 2 * DAY + 7),
    ("C", "A", DAY - 1000, DAY - 900), ("C", "B", DAY + 70_000, DAY + 71_000),
]
WANT = {("A", 0): 0, ("B", 1000): 2, ("C", DAY - 1000): 1}


@pytest.mark.parametrize("runs", [[[0], [1], [2]], [[0, 1, 2]], [[0], [0], [1, 2], [1], [2]]], ids=["by day", "at once", "days again"])
def test_pairs_of_late_detections_are_added(spark, scratch, runs):
    table, msgs = PairTable(spark, scratch), told(spark, TOLD)
    day = F.floor((F.unix_millis("timestamp") - T0) / DAY)
    for days in runs:
        table.update(msgs.where(day.isin(days)))
    got = Counter((r.plate, r.ts_ms_a - T0, r.added_on.toordinal()) for r in table.read().collect())
    first = next(r for r in msgs.limit(1).collect()).timestamp.date().toordinal()
    assert got == Counter((plate, t, first + days) for (plate, t), days in WANT.items())


def test_unfinished_runs_are_not_read(spark, scratch):
    tables = RunTables(spark, scratch)
    assert tables.read("x", "a int").count() == 0
    rows = spark.createDataFrame([(1,)], "a int")
    done, broken = tables.start(), tables.start()
    done.add("x", rows)
    done.commit()
    broken.add("x", rows)
    assert tables.read("x", "a int").count() == 1


def test_notices_have_their_proof(spark, scratch, data_root):
    base = f"{data_root}/odd"
    msgs = radar_messages(spark, base)
    got = penalty_notices(spark, base).collect()
    trips = enforcement.nearest_exit_pairs(spark, base).where("violation").collect()
    assert Counter(tuple(r)[:3] for r in got) == Counter((r.plate, r.ts_ms_a, r.ts_ms_b) for r in trips) and got
    first = {}
    for r in detection_ingest(spark, base).collect():
        key = (r.plate, r.radar_id, r.ts_ms)
        first[key] = min(first.get(key, (r.partition, r.offset)), (r.partition, r.offset))
    assert all((r.entry_partition, r.entry_offset) == first[r.plate, "A", r.ts_ms_a] for r in got)
    assert all((r.exit_partition, r.exit_offset) == first[r.plate, "B", r.ts_ms_b] for r in got)
    assert {r.issued for r in got} == {True, False} and all(r.fine_eur >= 68 for r in got)
    tables = write_notices(msgs, scratch)
    proof = tables.read("evidence", msgs.schema)
    named = {(r.entry_partition, r.entry_offset) for r in got} | {(r.exit_partition, r.exit_offset) for r in got}
    assert {(r.partition, r.offset) for r in proof.select("partition", "offset").collect()} == named
    assert proof.exceptAll(msgs.distinct()).count() == 0 and proof.count() == len(named)


def test_no_detections_no_notices(spark):
    nothing = spark.createDataFrame([], "partition int, offset long, plate string, radar_id string, ts_ms long, event_time timestamp")
    assert notices_of(nothing).count() == 0


def test_proof_is_found_in_copied_messages_with_one_shuffle_a_side(spark):
    msgs = messages(spark, [detection("A", "A", T0), detection("A", "B", T0 + 60_000), detection("A", "A", T0)])
    got = notices_of(decode_detections(msgs.union(msgs)))
    plan = got._jdf.queryExecution().executedPlan().toString()
    shuffled = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert shuffled and not any("radar_id" in keys for keys in shuffled)
    assert got.collect() == notices_of(decode_detections(msgs)).collect() and got.count() == 1

"""Live jobs over small files written by the tests."""

import os
import threading
from collections import Counter

from pyspark.sql import functions as F

from segwatch.operators.enforcement import assessed_pairs_from_messages
from segwatch.schemas import VEHICLE, WINDOW_COUNT
from segwatch.sources.topics import file_stream
from segwatch.streaming.pairs import detection_stream, start_vehicle_stream
from segwatch.streaming.service import ServiceLayout, dropped_late_rows, start_service, wait_for_first
from segwatch.streaming.sinks import TopicSink
from segwatch.streaming.windows import WindowCountTable, read_changelog, start_window_stream
from tests.helpers import T0, detection, golden_messages, messages

DAY = 86_400_000


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def decoded(spark, folder, schema=VEHICLE):
    return spark.read.parquet(folder).select(F.from_json("value", schema).alias("d")).select("d.*")


def test_stream_equals_batch_without_late_rows(spark, scratch):
    feed, sink = f"{scratch}/feed", TopicSink("all_vehicles", folder=f"{scratch}/out")
    msgs = golden_messages(spark)
    land(msgs, feed)
    start_vehicle_stream(file_stream(spark, feed, 1), sink, f"{scratch}/ckpt", available_now=True).awaitTermination()
    got = Counter(tuple(r) for r in decoded(spark, sink.folder).collect())
    want = Counter(tuple(r) for r in assessed_pairs_from_messages(msgs).collect())
    assert got == want


def test_pair_stream_runs_no_batch_without_data(spark, scratch):
    feed, sink = f"{scratch}/feed", TopicSink("all_vehicles", folder=f"{scratch}/out")
    before = dict(spark.sparkContext.getConf().getAll()), spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled")
    land(golden_messages(spark), feed)
    start_vehicle_stream(file_stream(spark, feed), sink, f"{scratch}/ckpt", available_now=True).awaitTermination()
    assert [x for x in os.listdir(f"{scratch}/ckpt/commits") if not x.startswith(".")] == ["0"]
    assert before == (dict(spark.sparkContext.getConf().getAll()), spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled"))


def test_pair_stream_writes_no_checksums_beside_those_of_the_file_system(spark, scratch):
    feed, sink = f"{scratch}/feed", TopicSink("all_vehicles", folder=f"{scratch}/out")
    land(golden_messages(spark), feed)
    start_vehicle_stream(file_stream(spark, feed), sink, f"{scratch}/ckpt", available_now=True).awaitTermination()
    names = [name for _, _, files in os.walk(f"{scratch}/ckpt/state") for name in files]
    assert any(name.endswith(".delta") for name in names) and not any(name.endswith(".delta.crc") and name[0] != "." for name in names)


def test_messages_are_parsed_for_the_side_they_may_belong_to(spark):
    # Made-up messages: the last two write the sensor's name with an escape, and as part of a plate.
    values = [detection("X-1", "A", T0), detection("X-1", "B", T0), '{"plate":"X-2","radar_id":"\\u0041","ts_ms":5}', detection("A-3", "B", T0)]
    told = {sensor: sorted((r.plate, r.radar_id) for r in detection_stream(messages(spark, values), sensor).collect()) for sensor in "AB"}
    assert told == {"A": [("A-3", "B"), ("X-1", "A"), ("X-2", "A")], "B": [("A-3", "B"), ("X-1", "B"), ("X-2", "A")]}


def test_watermarks_drop_late_rows_and_expire_state(spark, scratch):
    # One continuous query; each step lands one file and the query drains before the next.
    feed, sink = f"{scratch}/feed", TopicSink("all_vehicles", folder=f"{scratch}/out")
    base = T0 + DAY
    steps = [
        [("X1", "A", 0), ("X2", "B", 100000), ("X3", "A", 0)],
        [("X1", "B", 90000), ("X2", "A", 0)],
        [("K1", "A", 3600000)],
        [("K2", "B", 3600000)],
        [("X3", "B", 100000), ("X4", "A", 3000000), ("X4", "B", 3090000)],
    ]
    offset = 0
    land(messages(spark, [detection("WARM", "A", base - 10)], start_offset=offset), feed)
    offset += 1
    q = start_vehicle_stream(file_stream(spark, feed, 1), sink, f"{scratch}/ckpt")
    try:
        q.processAllAvailable()
        seen = []
        for step in steps:
            values = [detection(p, s, base + o) for p, s, o in step]
            land(messages(spark, values, start_offset=offset), feed)
            offset += len(values)
            q.processAllAvailable()
            seen.append(sorted(r.plate for r in decoded(spark, sink.folder).collect()))
        dropped = dropped_late_rows(q)
    finally:
        q.stop()
    assert dropped >= 1
    assert seen[0] == []
    assert seen[1] == ["X1", "X2"]
    assert seen[3] == ["X1", "X2"]
    assert seen[4] == ["X1", "X2", "X4"]


def test_window_counts_update_and_resume(spark, scratch):
    # availableNow restarts from one checkpoint after every step.
    feed = f"{scratch}/feed"
    sink = TopicSink("traffic_stats", folder=f"{scratch}/stats")
    table = WindowCountTable(spark, f"{scratch}/table")
    steps = [
        [("W1", "A", 0), ("W2", "A", 29999), ("W3", "A", 30000), ("W4", "B", 1000)],
        [("W5", "A", 10000)],
        [("W6", "A", 100000)],
        [("W7", "A", 20000), ("W8", "A", 35000)],
    ]
    offset = 0
    for step in steps:
        values = [detection(p, s, T0 + o) for p, s, o in step]
        land(messages(spark, values, start_offset=offset), feed)
        offset += len(values)
        start_window_stream(
            file_stream(spark, feed, 1), sink, f"{scratch}/ckpt", table, available_now=True
        ).awaitTermination()
    changes = {(r.window_start[-8:], r.vehicles_at_a) for r in read_changelog(spark, sink.folder).collect()}
    assert changes == {("00:00:00", 2), ("00:00:30", 1), ("00:00:00", 3), ("00:01:30", 1), ("00:00:30", 2)}
    final = {r.window_start[-8:]: r.vehicles_at_a for r in table.read().collect()}
    assert final == {"00:00:00": 3, "00:00:30": 2, "00:01:30": 1}


def test_window_table_keeps_the_largest_counts_in_any_order(spark, scratch):
    table = WindowCountTable(spark, f"{scratch}/table")
    a = spark.createDataFrame([("w1", "e1", 2), ("w2", "e2", 1)], WINDOW_COUNT)
    b = spark.createDataFrame([("w1", "e1", 1), ("w2", "e2", 4)], WINDOW_COUNT)
    for batch in (a, b, a):
        table.upsert(batch)
    assert {r.window_start: r.vehicles_at_a for r in table.read().collect()} == {"w1": 2, "w2": 4}
    table.compact()
    # A query with a new checkpoint brings a late batch after the others were merged.
    later = WindowCountTable(spark, f"{scratch}/table")
    later.upsert(spark.createDataFrame([("w3", "e3", 7), ("w1", "e1", 3)], WINDOW_COUNT))
    later.upsert(b)
    later.compact()
    table.compact()
    assert {r.window_start: r.vehicles_at_a for r in later.read().collect()} == {"w1": 3, "w2": 4, "w3": 7}


def test_new_checkpoint_adds_to_published_updates(spark, scratch):
    feed, sink = f"{scratch}/feed", TopicSink("traffic_stats", folder=f"{scratch}/stats")
    land(messages(spark, [detection("W1", "A", T0)]), feed)
    start_window_stream(file_stream(spark, feed, 1), sink, f"{scratch}/first", available_now=True).awaitTermination()
    land(messages(spark, [detection("W2", "A", T0)], start_offset=1), feed)
    start_window_stream(file_stream(spark, feed), sink, f"{scratch}/second", available_now=True).awaitTermination()
    assert sorted(r.vehicles_at_a for r in read_changelog(spark, sink.folder).collect()) == [1, 2]


def test_service_outlives_earlier_queries_and_stops_together(spark, scratch):
    feed = f"{scratch}/feed"
    land(golden_messages(spark), feed)
    start_vehicle_stream(file_stream(spark, feed), TopicSink("old", folder=f"{scratch}/old"), f"{scratch}/old-ckpt", available_now=True).awaitTermination()
    layout = ServiceLayout(checkpoint_root=f"{scratch}/ckpt", output_root=f"{scratch}/out")
    queries = start_service(spark, lambda: file_stream(spark, feed), layout)
    waiting = threading.Thread(target=wait_for_first, args=(queries,), daemon=True)
    waiting.start()
    waiting.join(4)
    assert waiting.is_alive() and all(q.isActive for q in queries)
    queries[1].stop()
    waiting.join(60)
    assert not waiting.is_alive() and not any(q.isActive for q in queries)


def test_violations_derived_from_published_pairs(spark, scratch):
    from segwatch.operators.enforcement import violations
    from segwatch.schemas import VIOLATION, VIOLATION_COLUMNS
    from segwatch.streaming.pairs import start_violations_from_pairs

    feed = f"{scratch}/feed"
    pairs_sink = TopicSink("all_vehicles", folder=f"{scratch}/pairs")
    viol_sink = TopicSink("violations", folder=f"{scratch}/violations")
    msgs = golden_messages(spark)
    land(msgs, feed)
    start_vehicle_stream(file_stream(spark, feed, 1), pairs_sink, f"{scratch}/ckpt_pairs", available_now=True).awaitTermination()
    published = spark.readStream.schema("key string, value string").parquet(pairs_sink.folder)
    start_violations_from_pairs(published, viol_sink, f"{scratch}/ckpt_viol", available_now=True).awaitTermination()
    got = Counter(tuple(r) for r in decoded(spark, viol_sink.folder, VIOLATION).collect())
    want = Counter(tuple(r) for r in violations(assessed_pairs_from_messages(msgs)).select(*VIOLATION_COLUMNS).collect())
    assert got == want and sum(got.values()) == 5


def test_ingest_and_quarantine_append_once_across_restarts(spark, scratch):
    from segwatch.operators.decode import decode_detections, rejection_reason
    from segwatch.streaming.ingest import start_detection_ingest, start_quarantine

    feed = f"{scratch}/feed"
    first = golden_messages(spark)
    # Made-up broken payloads: a status line, a truncated object and an unknown sensor.
    broken = messages(spark, ["sensor rebooting", '{"plate":"Z","radar_id":"A"', detection("Z", "C", T0)], start_offset=100)
    for batch in (first, broken):
        land(batch, feed)
        for start in (start_detection_ingest, start_quarantine):
            start(file_stream(spark, feed, 1), f"{scratch}/{start.__name__}", f"{scratch}/ckpt_{start.__name__}", available_now=True).awaitTermination()
    # A restart with nothing new must not add rows.
    start_detection_ingest(file_stream(spark, feed, 1), f"{scratch}/start_detection_ingest", f"{scratch}/ckpt_start_detection_ingest", available_now=True).awaitTermination()
    table = spark.read.parquet(f"{scratch}/start_detection_ingest")
    want = decode_detections(first.unionByName(broken))
    assert table.count() == want.count() == 27
    assert table.select("offset").distinct().count() == 27
    quarantine = {(r.offset, r.reason) for r in spark.read.parquet(f"{scratch}/start_quarantine").collect()}
    expected = {(r.offset, r.reason) for r in rejection_reason(first.unionByName(broken), ("A", "B")).where("reason is not null").collect()}
    assert quarantine == expected and (100, "not_json") in quarantine and (102, "bad_sensor") in quarantine


def test_running_totals_stream_matches_batch(spark, scratch, data_root):
    from segwatch.plans.dashboard import running_totals
    from segwatch.sources.tables import result_messages
    from segwatch.streaming.dashboard import latest_totals, start_running_totals

    base = f"{data_root}/sf0.001"
    feed = f"{scratch}/feed"
    msgs = result_messages(spark, base).distinct()
    for part in msgs.randomSplit([1.0, 1.0, 1.0], seed=7):
        land(part, feed)
    start_running_totals(file_stream(spark, feed, 1), f"{scratch}/totals", f"{scratch}/ckpt", available_now=True).awaitTermination()
    got = {r.topic: r.messages for r in latest_totals(spark, f"{scratch}/totals").collect()}
    want = {r.topic: r.messages for r in running_totals(spark, base).collect()}
    assert got == want


def test_dashboard_feed_ignores_batch_boundaries(spark, scratch, data_root):
    from segwatch.plans.dashboard import dashboard_refresh, feed_status
    from segwatch.sources.tables import result_messages
    from segwatch.streaming.dashboard import latest_figures, start_dashboard_feed

    base = f"{data_root}/odd"
    msgs = result_messages(spark, base).distinct()
    results = []
    for name, weights in (("one", [1.0]), ("five", [1.0] * 5)):
        feed = f"{scratch}/{name}/feed"
        for part in msgs.randomSplit(weights, seed=3):
            land(part, feed)
        start_dashboard_feed(
            file_stream(spark, feed, 1), f"{scratch}/{name}/dash", f"{scratch}/{name}/ckpt", retain=50, available_now=True
        ).awaitTermination()
        results.append(latest_figures(spark, f"{scratch}/{name}/dash").first().asDict())
    assert results[0] == results[1]
    want = {**dashboard_refresh(spark, base, n=50).first().asDict(), **feed_status(spark, base).first().asDict()}
    assert results[0] == want


def test_dashboard_lists_and_a_new_checkpoint(spark, scratch, data_root):
    from segwatch.operators.results import replay, route
    from segwatch.sources.tables import result_messages
    from segwatch.streaming.dashboard import SHOWN_COLUMNS, latest_figures, latest_lists, newest_first, newest_rows, start_dashboard_feed

    msgs = result_messages(spark, f"{data_root}/odd")
    parts = msgs.distinct().randomSplit([1.0, 1.0, 1.0], seed=5)
    for part in [*parts, parts[0]]:
        land(part, f"{scratch}/feed")
    start_dashboard_feed(file_stream(spark, f"{scratch}/feed", 1), f"{scratch}/dash", f"{scratch}/ckpt", available_now=True).awaitTermination()
    got = {(r.topic, r.position): tuple(r)[2:] for r in latest_lists(spark, f"{scratch}/dash").collect()}
    want = {}
    for (topic, rows), n in zip(route(replay(msgs)).items(), (500, 500, 200)):
        missing = [c for c in (*SHOWN_COLUMNS, "ts_ms_a", "ts_ms_b") if c not in rows.columns]
        full = rows.select("*", *(F.lit(None).alias(c) for c in missing))
        for k, r in enumerate(full.orderBy(*newest_first()).limit(n).select(SHOWN_COLUMNS[2:]).collect()):
            want[topic, k + 1] = tuple(r)
    assert got == want
    listed = newest_rows(spark, f"{scratch}/dash", "violations").collect()
    assert [r.position for r in listed] == list(range(1, 21))

    # A query with a new checkpoint counts its batches from 0; what it publishes is still the newest.
    land(msgs.where("topic = 'all_vehicles'").distinct().limit(7), f"{scratch}/again")
    start_dashboard_feed(file_stream(spark, f"{scratch}/again", 1), f"{scratch}/dash", f"{scratch}/new", available_now=True).awaitTermination()
    assert latest_figures(spark, f"{scratch}/dash").first().pairs <= 7


def test_totals_after_a_new_checkpoint(spark, scratch):
    from segwatch.streaming.dashboard import latest_totals, start_running_totals

    for name, counts in (("first", [1, 1, 1]), ("second", [2])):
        for k, n in enumerate(counts):
            land(messages(spark, ["{}"] * n, topic="violations", start_offset=10 * k), f"{scratch}/{name}/feed")
        start_running_totals(file_stream(spark, f"{scratch}/{name}/feed", 1), f"{scratch}/totals", f"{scratch}/{name}/ckpt", available_now=True).awaitTermination()
        assert [tuple(r) for r in latest_totals(spark, f"{scratch}/totals").collect()] == [("violations", sum(counts))]

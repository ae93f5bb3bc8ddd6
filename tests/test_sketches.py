"""Approximate jobs against exact answers, within their stated error."""

import math
from collections import Counter

import numpy as np

from segwatch.operators.sketches import frequent_items
from segwatch.plans.detections import approx_distinct_plates_daily, approx_frequent_plates, detection_table
from segwatch.plans.enforcement import approx_speed_quantiles, assessed
from segwatch.functions.time import utc_day
from pyspark.sql import functions as F


def test_frequent_items_bounds(spark):
    rng = np.random.default_rng(3)
    # Made-up skewed keys: a few heavy ones and a long tail.
    heavy = ["h0"] * 3000 + ["h1"] * 800 + ["h2"] * 210 + ["h3"] * 90
    tail = [f"t{int(x)}" for x in rng.integers(0, 5000, 16000)]
    items = heavy + tail
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "plate string").repartition(7)
    n = len(items)
    got = {r.item: r.estimate for r in frequent_items(df, "plate", 0.0075, 0.0005).collect()}
    exact = Counter(items)
    for item, c in exact.items():
        if c > 0.01 * n:
            assert item in got
        if c <= 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.001 * n


def test_frequent_plates_on_tables(spark, data_root):
    base = f"{data_root}/sf0.001"
    dets = detection_table(spark, base)
    n = dets.count()
    exact = {r.plate: r["count"] for r in dets.groupBy("plate").count().collect()}
    got = {r.plate: r.detections_estimate for r in approx_frequent_plates(spark, base).collect()}
    for plate, c in exact.items():
        if c > 0.01 * n:
            assert plate in got
        if c <= 0.005 * n:
            assert plate not in got
    for plate, est in got.items():
        assert abs(est - exact[plate]) <= 0.001 * n


def test_distinct_plates_within_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    dets = detection_table(spark, base).where(F.col("event_time").isNotNull() & F.col("radar_id").isin("A", "B"))
    exact = {
        (r.day, r.radar_id): r.n
        for r in dets.groupBy(utc_day("ts_ms").alias("day"), "radar_id").agg(F.count_distinct("plate").alias("n")).collect()
    }
    got = {(r.day, r.radar_id): r.plates_estimate for r in approx_distinct_plates_daily(spark, base).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (2 if n < 40 else 0.05 * n), key


def test_speed_quantiles_within_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    speeds = {}
    for r in assessed(spark, base).select(utc_day("ts_ms_a").alias("day"), "avg_speed_kmh").collect():
        speeds.setdefault(r.day, []).append(r.avg_speed_kmh)
    for r in approx_speed_quantiles(spark, base).collect():
        values = sorted(speeds[r.day])
        assert r.pairs == len(values)
        for q, est in ((0.5, r.p50_kmh), (0.85, r.p85_kmh), (0.95, r.p95_kmh)):
            target = math.ceil(q * len(values))
            slack = max(1, 0.01 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r.day, q)


def test_clock_skew_quantiles_within_rank_error(spark, data_root):
    from segwatch.plans.detections import paired_sensor_detections, sensor_clock_skew

    base = f"{data_root}/sf0.001"
    dets = paired_sensor_detections(detection_table(spark, base))
    lags = {}
    for r in dets.select(utc_day("ts_ms").alias("day"), "radar_id", (F.unix_millis("timestamp") - F.col("ts_ms")).alias("lag")).collect():
        lags.setdefault((r.day, r.radar_id), []).append(r.lag)
    rows = sensor_clock_skew(spark, base).collect()
    assert {(r.day, r.radar_id) for r in rows} == set(lags)
    for r in rows:
        values = sorted(lags[(r.day, r.radar_id)])
        assert r.messages == len(values)
        for q, est in ((0.5, r.median_lag_ms), (0.95, r.p95_lag_ms)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))

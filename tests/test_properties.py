"""Properties that hold whatever the input."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segwatch.operators.decode import detections
from segwatch.operators.enforcement import assessed_pairs_from_messages
from segwatch.operators.misreads import masked_keys
from segwatch.operators.pairing import exit_keys
from segwatch.operators.windows import entry_detections, window_counts
from segwatch.schemas import PAIR_COLUMNS
from segwatch.sources.tables import radar_messages
from tests.helpers import T0, detection, messages


def _pairs(df):
    return Counter(tuple(r) for r in df.select(*PAIR_COLUMNS).collect())


def test_pairs_ignore_partitioning(spark, data_root):
    msgs = radar_messages(spark, f"{data_root}/odd")
    one = assessed_pairs_from_messages(msgs.coalesce(1))
    many = assessed_pairs_from_messages(msgs.repartition(13))
    assert _pairs(one) == _pairs(many)


def test_bucketed_join_equals_plain_join(spark, data_root):
    dets = detections(radar_messages(spark, f"{data_root}/odd"))
    ok = F.col("event_time").isNotNull()
    a = dets.where((F.col("radar_id") == "A") & ok).select("plate", F.col("ts_ms").alias("ts_ms_a"))
    b = dets.where((F.col("radar_id") == "B") & ok).select(F.col("plate").alias("p"), F.col("ts_ms").alias("ts_ms_b"))
    gap = F.col("ts_ms_b") - F.col("ts_ms_a")
    plain = a.join(b, (F.col("plate") == F.col("p")) & (gap > 0) & (gap <= 1_800_000)).select("plate", "ts_ms_a", "ts_ms_b")
    bucketed = assessed_pairs_from_messages(radar_messages(spark, f"{data_root}/odd")).select("plate", "ts_ms_a", "ts_ms_b")
    assert Counter(tuple(r) for r in plain.collect()) == Counter(tuple(r) for r in bucketed.collect())


def test_window_counts_sum_to_entries(spark, data_root):
    dets = detections(radar_messages(spark, f"{data_root}/sf0.001"))
    total = window_counts(dets).agg(F.sum("vehicles_at_a")).first()[0]
    assert total == entry_detections(dets).count()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=1_800_000), min_size=5, max_size=40, unique=True))
def test_fines_never_fall_as_speed_rises(spark, gaps):
    values = []
    for i, g in enumerate(gaps):
        values += [detection(f"H{i}", "A", T0), detection(f"H{i}", "B", T0 + g)]
    rows = assessed_pairs_from_messages(messages(spark, values)).collect()
    by_speed = sorted((r.avg_speed_kmh, r.fine_eur, r.excess_kmh) for r in rows)
    assert len(rows) == len(gaps)
    for (s1, f1, e1), (s2, f2, e2) in zip(by_speed, by_speed[1:]):
        assert f1 <= f2 and e1 <= e2


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from segwatch.plans.traffic import daily_peak_windows, window_counts as window_job

    base = f"{data_root}/odd"
    jobs = [
        lambda: assessed_pairs_from_messages(radar_messages(spark, base)).select(*PAIR_COLUMNS),
        lambda: window_job(spark, base),
        lambda: daily_peak_windows(spark, base),
    ]
    utc = [Counter(tuple(r) for r in job().collect()) for job in jobs]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        shifted = [Counter(tuple(r) for r in job().collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == shifted


def test_most_exits_have_one_bucket(spark):
    half_hours = spark.range(400).select(F.lit("AA-123-AA").alias("plate"), (F.col("id") * 1_800_000 + 1).alias("ts_ms_b"))
    assert exit_keys(half_hours).count() <= 500


def test_plates_have_three_keys_whatever_their_length(spark):
    plates = spark.createDataFrame([("A",), ("AA-123-AA",), ("AA-123-AA" * 9,)], "plate string")
    assert [len(row[0]) for row in plates.select(masked_keys(F.col("plate"))).collect()] == [3, 3, 3]

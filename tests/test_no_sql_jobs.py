"""Jobs without a DuckDB statement: round trips, held-out accuracy, brute force."""

from collections import Counter

from pyspark.sql import functions as F

from segwatch.operators.enforcement import entries_and_exits
from segwatch.plans.detections import detection_table
from segwatch.plans.enforcement import assess_pairs, encode_vehicle_messages, encode_violation_messages, nearest_exit_pairs, violation_list
from segwatch.plans.traffic import forecast_hourly, hourly_entry_counts, traffic_volume_forecast
from segwatch.schemas import PAIR_COLUMNS, VEHICLE, VIOLATION, VIOLATION_COLUMNS
from tests.test_matching import sequential

WEEK = 7 * 86_400_000


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_vehicle_messages_round_trip(spark, data_root):
    base = f"{data_root}/odd"
    msgs = encode_vehicle_messages(spark, base)
    back = msgs.select("key", F.from_json("value", VEHICLE).alias("d")).select("key", "d.*")
    assert back.where(F.col("key") != F.col("plate")).count() == 0
    assert _rows(back, PAIR_COLUMNS) == _rows(assess_pairs(spark, base), PAIR_COLUMNS)
    # compact JSON: no blank after a member separator or name separator
    assert msgs.where(F.col("value").rlike(r'(",|\d,|e,|\{) "|": ')).count() == 0


def test_violation_messages_round_trip(spark, data_root):
    base = f"{data_root}/sf0.001"
    msgs = encode_violation_messages(spark, base)
    back = msgs.select(F.from_json("value", VIOLATION).alias("d")).select("d.*")
    assert _rows(back, VIOLATION_COLUMNS) == _rows(violation_list(spark, base), VIOLATION_COLUMNS)
    assert msgs.where(F.col("value").contains('"violation"')).count() == 0


def test_nearest_exit_pairs_brute_force(spark, data_root):
    base = f"{data_root}/odd"
    entries, exits = entries_and_exits(detection_table(spark, base))
    e = {(r.plate, r.ts_ms_a) for r in entries.collect()}
    x = {(r.plate, r.ts_ms_b) for r in exits.collect()}
    want = sequential(e, x, 1_800_000)
    got = Counter((r.plate, r.ts_ms_a, r.ts_ms_b) for r in nearest_exit_pairs(spark, base).collect())
    assert got == want


def test_forecast_beats_flat_mean_on_held_out_week(spark, data_root):
    base = f"{data_root}/sf0.1"
    hourly = hourly_entry_counts(detection_table(spark, base)).cache()
    end = hourly.agg(F.max("hour_ms")).first()[0]
    cutoff = end - WEEK
    train = hourly.where(F.col("hour_ms") <= cutoff)
    forecast = forecast_hourly(train, days=7)
    actual = forecast.select("hour_ms").join(hourly, "hour_ms", "left").fillna(0, ["entries"])
    flat = train.agg(F.sum("entries")).first()[0] / ((cutoff - train.agg(F.min("hour_ms")).first()[0]) / 3_600_000 + 1)
    scored = forecast.join(actual, "hour_ms").select(
        F.avg(F.abs(F.col("forecast_entries") - F.col("entries"))).alias("model"),
        F.avg(F.abs(F.lit(flat) - F.col("entries"))).alias("flat"),
    ).first()
    assert forecast.count() == 7 * 24
    assert scored.model <= scored.flat, scored


def test_forecast_takes_all_history_and_withstands_wrong_clocks(spark):
    hour = 3_600_000
    now = 2_900 * WEEK
    steady = [(now - w * WEEK, 10) for w in range(30)]  # the same hour of 30 weeks

    def next_week(rows, last=None):
        made = forecast_hourly(spark.createDataFrame(rows, "hour_ms long, entries long"), days=7, last_hour_ms=last)
        return {r.hour_ms: r.forecast_entries for r in made.collect()}

    plain = next_week(steady)
    assert abs(plain[now + WEEK] - 10) < 1e-9 and plain[now + hour] == 0
    # One event from 1970 and one from the far future.
    wrong = next_week([*steady, (5 * hour, 1), (now + 900 * WEEK, 1)], last=now)
    assert abs(wrong[now + WEEK] - 10) < 0.1 and len(wrong) == 168
    # Old weeks count, but less than new ones.
    older = next_week([(now - w * WEEK, 10 if w < 10 else 100) for w in range(30)])[now + WEEK]
    assert 10 < older < 55


def test_forecast_job_shape(spark, data_root):
    df = traffic_volume_forecast(spark, f"{data_root}/sf0.001", days=2)
    rows = df.collect()
    assert len(rows) == 48
    assert all(r.forecast_entries >= 0 for r in rows)
    assert [r.hour_ms for r in rows] == sorted(r.hour_ms for r in rows) or len({r.hour_ms for r in rows}) == 48


def test_written_detections_table_round_trip(spark, data_root, scratch):
    from segwatch.operators.enforcement import assessed_pairs_from_detections
    from segwatch.plans.detections import write_detections
    from segwatch.sources.tables import read_detections

    base = f"{data_root}/odd"
    dets = detection_table(spark, base)
    write_detections(dets, f"{scratch}/detections")
    table = read_detections(spark, f"{scratch}/detections")
    cols = ["partition", "offset", "plate", "radar_id", "ts_ms", "event_time"]
    assert _rows(table, cols) == _rows(dets, cols)
    assert _rows(assessed_pairs_from_detections(table), PAIR_COLUMNS) == _rows(assess_pairs(spark, base), PAIR_COLUMNS)


def test_assessed_pairs_table_prunes_days(spark, data_root, scratch):
    from segwatch.plans.enforcement import write_assessed_pairs

    base = f"{data_root}/sf0.001"
    pairs = assess_pairs(spark, base)
    write_assessed_pairs(pairs, f"{scratch}/pairs")
    table = spark.read.parquet(f"{scratch}/pairs")
    assert _rows(table, PAIR_COLUMNS) == _rows(pairs, PAIR_COLUMNS)
    one_day = table.where(F.col("day") == "2025-03-01")
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().executedPlan().toString()


def test_retained_results_cut_each_topic(spark, data_root):
    from segwatch.plans.dashboard import retain_latest_pairs, retained_results

    base = f"{data_root}/sf0.01"
    kept = retained_results(spark, base)
    assert kept["all_vehicles"].count() == 500
    assert kept["violations"].count() == 500
    assert kept["traffic_stats"].count() == 200
    assert _rows(kept["all_vehicles"], ["partition", "offset"]) == _rows(retain_latest_pairs(spark, base), ["partition", "offset"])

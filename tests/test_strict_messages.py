"""Messages that are almost JSON, and values that no sensor sends. All are made up for the tests."""

import csv
import glob

from pyspark.sql import functions as F

from segwatch.operators.decode import decode_detections, rejection_reason
from segwatch.operators.results import dashboard_figures, decode_topic, one_decimal_text
from segwatch.plans.dashboard import export_violations_csv
from segwatch.schemas import VEHICLE, VIOLATION
from tests.helpers import T0, detection, messages

GOOD = detection("AB-1", "A", T0)
NOT_JSON = [GOOD + " trailing", GOOD + GOOD, GOOD + "}", GOOD + "," + GOOD, GOOD.replace('"', "'"), '{"plate": NaN}', "null", "[1]", "7", GOOD[:-1]]


def test_only_whole_json_objects_are_detections(spark):
    msgs = messages(spark, [GOOD, f"  {GOOD} ", *NOT_JSON])
    assert sorted(r.offset for r in decode_detections(msgs).collect()) == [0, 1]
    reasons = {r.offset: r.reason for r in rejection_reason(msgs).select("offset", "reason").collect()}
    assert reasons == {0: None, 1: None} | {i: "not_json" for i in range(2, 2 + len(NOT_JSON))}


def test_numeric_plates_stay_as_sent(spark):
    sent = ["1.50", "1e5", "-0.0", "12", "true", '"1.50"', '"A.1"', "12345678901234567890"]
    msgs = messages(spark, [f'{{"radar_id": "A", "ts_ms": {T0}, "plate" : {plate}}}' for plate in sent])
    got = [r.plate for r in decode_detections(msgs).orderBy("offset").collect()]
    assert got == [plate.strip('"') for plate in sent]


def test_braces_inside_and_around_an_object(spark):
    values = ['{"plate": "a}"}', '{"plate": "a{", "x": {}}', '{"plate": "a"} {}', '{"plate": "a", "ts_ms": "5"}', '{"plate": "a}']
    assert [r.plate for r in decode_detections(messages(spark, values)).orderBy("offset").collect()] == ["a}", "a{", "a"]


def test_mistyped_members_of_results_are_null(spark):
    values = [
        '{"plate": 7, "ts_ms_a": "5", "avg_speed_kmh": "NaN", "violation": "true", "fine_eur": 68}',
        '{"plate": "X", "ts_ms_a": 5, "avg_speed_kmh": 100, "violation": true, "fine_eur": 1.5}',
        '{"plate": "X"} trailing',
    ]
    rows = messages(spark, values, topic="all_vehicles").select(
        "topic", "partition", "offset", F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("value")
    )
    got = [tuple(r) for r in decode_topic(rows, "all_vehicles").orderBy("offset").select("plate", "ts_ms_a", "avg_speed_kmh", "violation", "fine_eur").collect()]
    assert got == [(None, None, None, None, 68), ("X", 5, 100.0, True, None)]


def test_no_speed_stops_the_figures(spark):
    rows = [("X", 1, 2, speed, True, 0.0, 68, "t") for speed in (100.0, 1e19, -1e300)]
    figures = dashboard_figures(spark.createDataFrame(rows, VEHICLE)).first()
    assert (figures.pairs, figures.violations, figures.max_speed_kmh) == (3, 3, 1e19)
    assert figures.mean_speed_kmh == 33.3  # beyond 10^15 km/h either way a speed counts as that
    text = spark.createDataFrame([(112.25,), (1e40,), (None,)], "x double").select(one_decimal_text(F.col("x")).alias("x")).collect()
    assert [r.x for r in text] == ["112.3", "1.0E40", None]


def test_csv_export_keeps_text(spark, scratch):
    plates = [" AB-1 ", 'A"B', "a,b", "\u0410B"]
    rows = spark.createDataFrame([(p, 1, 2, 120.0, 10.0, 68, "t") for p in plates], VIOLATION)
    folder = export_violations_csv(rows.coalesce(1), scratch)
    (part,) = glob.glob(f"{folder}/part-*.csv")
    with open(part, encoding="utf-8", newline="") as lines:
        read = list(csv.reader(lines))
    assert sorted(p for row in read[1:] for p in row if p in plates) == sorted(plates)

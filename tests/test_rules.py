"""Golden cases for decoding, pairing, speed, fines, windows, figures and formats."""

from collections import Counter

from pyspark.sql import functions as F

from segwatch.config import DEFAULT_SEGMENT, Segment
from segwatch.operators.decode import decode_detections, detections, rejection_reason
from segwatch.operators.enforcement import assessed_pairs_from_messages, violations
from segwatch.operators.results import dashboard_figures
from segwatch.operators.windows import window_counts, with_window_text
from segwatch.schemas import PAIR_COLUMNS
from segwatch.sources.topics import encode_for_topic
from tests.helpers import GOLDEN_PAIRS, T0, detection, golden_messages, messages


def _pairs(rows):
    return Counter(
        (r.plate, r.ts_ms_a - T0, r.ts_ms_b - T0, r.avg_speed_kmh, r.violation, r.excess_kmh, r.fine_eur, r.detected_at)
        for r in rows
    )


def test_golden_pairs(spark):
    got = assessed_pairs_from_messages(golden_messages(spark)).collect()
    assert _pairs(got) == Counter(GOLDEN_PAIRS)


def test_golden_pairs_without_salting_are_the_same(spark):
    plain = Segment(hot_plates=())
    got = assessed_pairs_from_messages(golden_messages(spark), plain).collect()
    assert _pairs(got) == Counter(GOLDEN_PAIRS)


def test_hot_plate_salting_keeps_every_pair(spark):
    # Every golden plate declared hot: each is split over the salts, results unchanged.
    hot = Segment(hot_plates=tuple(f"V{i:02d}" for i in range(1, 13)), hot_plate_salts=5)
    got = assessed_pairs_from_messages(golden_messages(spark), hot).collect()
    assert _pairs(got) == Counter(GOLDEN_PAIRS)


def test_golden_window_counts(spark):
    counts = with_window_text(window_counts(detections(golden_messages(spark)))).collect()
    got = {r.window_start[-8:]: r.vehicles_at_a for r in counts}
    assert got == {"00:00:00": 8, "00:00:30": 1, "00:01:30": 1, "00:10:00": 1}
    assert all(r.window_end > r.window_start for r in counts)


def test_fine_boundaries(spark):
    # (elapsed ms, speed, excess, fine) on both sides of every threshold
    cases = [
        (98138, 110.0, 0.0, 0), (98137, 110.1, 0.1, 68), (83045, 130.0, 20.0, 68), (83044, 130.1, 20.1, 90),
        (77116, 140.0, 30.0, 90), (77115, 140.1, 30.1, 135), (71977, 150.0, 40.0, 135), (71976, 150.1, 40.1, 400),
        (67479, 160.0, 50.0, 400), (67478, 160.1, 50.1, 1500), (192000, 56.2, 0.0, 0), (1, 10800000.0, 10799890.0, 1500),
    ]
    values = []
    for i, (gap, *_rest) in enumerate(cases):
        plate = f"F{i:02d}"
        values += [detection(plate, "A", T0), detection(plate, "B", T0 + gap)]
    got = {r.ts_ms_b - r.ts_ms_a: (r.avg_speed_kmh, r.excess_kmh, r.fine_eur) for r in assessed_pairs_from_messages(messages(spark, values)).collect()}
    assert got == {gap: (speed, excess, fine) for gap, speed, excess, fine in cases}


def test_decoding_rules(spark):
    # Made-up payloads covering each decoding rule.
    values = [
        '{"plate":"P","radar_id":"A","ts_ms":1}',
        '{"plate":"P","radar_id":"A","ts_ms":1,"x":2}',
        '{"plate":7,"radar_id":"A","ts_ms":1}',
        '{"plate":"","radar_id":"A","ts_ms":1}',
        '{"plate":"P","radar_id":"A"}',
        '{"plate":"P","radar_id":"A","ts_ms":"1"}',
        '{"plate":"P","radar_id":"A","ts_ms":1.5}',
        '{"radar_id":"A","ts_ms":1}',
        '{"Plate":"P","radar_id":"A","ts_ms":1}',
        '[{"plate":"P","radar_id":"A","ts_ms":1}]',
        '{"plate":"P","radar_id":"A","ts_ms":1',
        "not json",
        "",
        None,
        '{"plate":" p\\u00a0","radar_id":"B","ts_ms":300000000000000}',
    ]
    got = {r.offset: (r.plate, r.radar_id, r.ts_ms, r.event_time is None) for r in decode_detections(messages(spark, values)).collect()}
    assert got == {
        0: ("P", "A", 1, False),
        1: ("P", "A", 1, False),
        2: ("7", "A", 1, False),
        3: ("", "A", 1, False),
        4: ("P", "A", None, True),
        5: ("P", "A", None, True),
        6: ("P", "A", None, True),
        14: (" p ", "B", 300000000000000, True),
    }
    reasons = {r.offset: r.reason for r in rejection_reason(messages(spark, values)).collect()}
    assert reasons == {
        0: None, 1: None, 2: None, 3: None, 4: "bad_time", 5: "bad_time", 6: "bad_time", 7: "no_plate",
        8: "no_plate", 9: "not_json", 10: "not_json", 11: "not_json", 12: "empty", 13: "empty", 14: "bad_time",
    }


def test_verbatim_copies_count_once_and_resends_count_again(spark):
    base = messages(spark, [detection("R1", "A", T0), detection("R1", "B", T0 + 100000)])
    resend = messages(spark, [detection("R1", "B", T0 + 100000)], start_offset=7)
    doubled = base.unionByName(base).unionByName(resend)
    assert assessed_pairs_from_messages(doubled).count() == 2


def test_figures_over_golden_pairs(spark):
    pairs = assessed_pairs_from_messages(golden_messages(spark))
    row = dashboard_figures(pairs).first()
    assert (row.pairs, row.violations, row.compliance_pct, row.mean_speed_kmh, row.max_speed_kmh) == (9, 5, 44.4, 98.9, 180.0)
    empty = dashboard_figures(pairs.limit(0)).first()
    assert (empty.pairs, empty.violations, empty.compliance_pct, empty.mean_speed_kmh, empty.max_speed_kmh) == (0, 0, 100.0, 0.0, 0.0)


def test_half_up_on_exact_tenths(spark):
    # Mean of 100.2 and 100.3 is exactly 100.25, which rounds up.
    df = spark.createDataFrame([(100.2, False, 0), (100.3, False, 0)], "avg_speed_kmh double, violation boolean, fine_eur int")
    assert dashboard_figures(df).first().mean_speed_kmh == 100.3


def test_message_formats(spark):
    pairs = assessed_pairs_from_messages(golden_messages(spark)).where(F.col("plate") == "V03")
    vehicle = encode_for_topic(pairs, "plate", PAIR_COLUMNS).first()
    assert vehicle.key == "V03"
    assert vehicle.value == (
        '{"plate":"V03","ts_ms_a":1704067202120,"ts_ms_b":1704067262120,"avg_speed_kmh":180.0,'
        '"violation":true,"excess_kmh":70.0,"fine_eur":1500,"detected_at":"2024-01-01 00:00:02.12"}'
    )
    viol = violations(pairs).first()
    assert "violation" not in viol.asDict()
    fast = assessed_pairs_from_messages(messages(spark, [detection("Z", "A", T0), detection("Z", "B", T0 + 1)]))
    assert '"avg_speed_kmh":1.08E7' in encode_for_topic(fast, "plate", PAIR_COLUMNS).first().value


def test_segment_parameters_are_used(spark):
    seg = Segment(distance_km=6.0, limit_kmh=200.0)
    rows = assessed_pairs_from_messages(golden_messages(spark), seg).where(F.col("plate") == "V03").collect()
    assert rows[0].avg_speed_kmh == 360.0 and rows[0].excess_kmh == 160.0 and rows[0].fine_eur == 1500
    assert DEFAULT_SEGMENT.max_transit_ms == 1_800_000


def test_tariff_table_lookup(spark):
    from segwatch.plans.enforcement import apply_tariff

    # A made-up tariff: above 10 km/h -> 50, above 60 km/h -> 200.
    bands = spark.createDataFrame([(1, 10.0, 50), (2, 60.0, 200)], "band int, excess_above_kmh double, fine_eur int")
    viol = spark.createDataFrame(
        [("P", 1, 2, 5.0), ("P", 1, 3, 10.0), ("P", 1, 4, 10.1), ("P", 1, 5, 60.0), ("P", 1, 6, 60.5)],
        "plate string, ts_ms_a long, ts_ms_b long, excess_kmh double",
    )
    got = {r.ts_ms_b: (r.band, r.fine_eur) for r in apply_tariff(viol, bands).collect()}
    assert got == {2: (None, 0), 3: (None, 0), 4: (1, 50), 5: (1, 50), 6: (2, 200)}


def test_default_tariff_table_equals_fixed_bands(spark, data_root):
    from segwatch.plans.enforcement import fines_with_tariff, violation_list

    base = f"{data_root}/sf0.001"
    by_tariff = Counter((r.plate, r.ts_ms_a, r.ts_ms_b, r.fine_eur) for r in fines_with_tariff(spark, base).collect())
    fixed = Counter((r.plate, r.ts_ms_a, r.ts_ms_b, r.fine_eur) for r in violation_list(spark, base).collect())
    assert by_tariff == fixed

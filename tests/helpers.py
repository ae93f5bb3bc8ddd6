"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import json

from segwatch.schemas import MESSAGE

T0 = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC


def ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def detection(plate, radar_id, ts_ms) -> str:
    return json.dumps({"plate": plate, "radar_id": radar_id, "ts_ms": ts_ms})


def messages(spark, values, topic="radar_events", start_offset=0, sent_ms=None, keys=None):
    """One message per value (text or None), offsets counting up, sent at
    ``sent_ms`` (a list) or one second apart from T0."""
    rows = []
    for i, v in enumerate(values):
        sent = sent_ms[i] if sent_ms is not None else T0 + 1000 * i
        key = None if keys is None or keys[i] is None else keys[i].encode("utf-8")
        rows.append((key, None if v is None else v.encode("utf-8"), topic, 0, start_offset + i, ts(sent), 0))
    return spark.createDataFrame(rows, MESSAGE)


# Detections of the golden pairing case: (plate, sensor, offset from T0 in ms).
GOLDEN_DETECTIONS = [
    ("V01", "A", 0), ("V01", "B", 108000),
    ("V02", "A", 1000), ("V02", "B", 91000),
    ("V03", "A", 2120), ("V03", "B", 62120),
    ("V04", "A", 3000),
    ("V05", "B", 4000),
    ("V06", "A", 5000), ("V06", "B", 5000),
    ("V07", "A", 106000), ("V07", "B", 6000),
    ("V08", "A", 7000), ("V08", "B", 1807000),
    ("V09", "A", 8000), ("V09", "B", 1808001),
    ("V10", "A", 9000), ("V10", "B", 109000), ("V10", "A", 609000), ("V10", "B", 689000),
    ("V11", "A", 30000), ("V11", "B", 126000), ("V11", "B", 126000),
    ("V12", "a", 31000), ("V12", "C", 32000), ("V12", "B", 131000),
]

# Expected assessed pairs: plate, A offset, B offset, speed, violation, excess, fine, detected_at.
GOLDEN_PAIRS = [
    ("V01", 0, 108000, 100.0, False, 0.0, 0, "2024-01-01 00:00:00"),
    ("V02", 1000, 91000, 120.0, True, 10.0, 68, "2024-01-01 00:00:01"),
    ("V03", 2120, 62120, 180.0, True, 70.0, 1500, "2024-01-01 00:00:02.12"),
    ("V08", 7000, 1807000, 6.0, False, 0.0, 0, "2024-01-01 00:00:07"),
    ("V10", 9000, 109000, 108.0, False, 0.0, 0, "2024-01-01 00:00:09"),
    ("V10", 9000, 689000, 15.9, False, 0.0, 0, "2024-01-01 00:00:09"),
    ("V10", 609000, 689000, 135.0, True, 25.0, 90, "2024-01-01 00:10:09"),
    ("V11", 30000, 126000, 112.5, True, 2.5, 68, "2024-01-01 00:00:30"),
    ("V11", 30000, 126000, 112.5, True, 2.5, 68, "2024-01-01 00:00:30"),
]


def golden_messages(spark):
    return messages(spark, [detection(p, s, T0 + o) for p, s, o in GOLDEN_DETECTIONS])

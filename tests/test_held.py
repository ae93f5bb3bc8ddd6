"""Detections held between batches. All are made up for the tests."""

import random
from segwatch.sources.topics import file_stream
from segwatch.streaming.pairs import start_missing_vehicle_alerts
from tests.helpers import T0, detection, messages

MINUTE, HOUR = 60_000, 3_600_000


def play(spark, scratch, batches, start):
    """Run a stream once for each batch of (plate, sensor, time); gives the last run."""
    offset = 0
    for batch in batches:
        values = [detection(plate, sensor, T0 + ms) for plate, sensor, ms in batch]
        messages(spark, values, start_offset=offset).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        offset += len(values)
        query = start(file_stream(spark, f"{scratch}/feed"))
        query.awaitTermination()
    return query


def test_missing_vehicles_are_reported_once_and_only_without_exit(spark, scratch):
    batches = [
        [("gone", "A", 0), ("through", "A", 0), ("slow", "A", 10 * MINUTE), ("", "A", 5 * MINUTE)],
        [("through", "B", 2 * MINUTE), ("slow", "B", 40 * MINUTE), ("gone", "B", 31 * MINUTE)],
        [("next", "A", 3 * HOUR), ("next", "B", 3 * HOUR + MINUTE)],
        [("last", "A", 6 * HOUR), ("other", "B", 6 * HOUR)],
    ]
    play(spark, scratch, batches, lambda feed: start_missing_vehicle_alerts(feed, f"{scratch}/out", f"{scratch}/ckpt", available_now=True))
    got = spark.read.parquet(f"{scratch}/out").select("partition", "offset", "plate", "ts_ms_a").collect()
    assert sorted(map(tuple, got)) == [(0, 0, "gone", T0), (0, 3, "", T0 + 5 * MINUTE)]

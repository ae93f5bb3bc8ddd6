"""The pair and violation streams.

Each sensor side carries its own event-time watermark, set after the sensor
filter; entries and exits stay in state only while a later row could
still match them, and each pair is emitted once, in append mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segwatch.config import DEFAULT_SEGMENT, Segment, StreamSettings
from segwatch.operators.decode import decode_detections
from segwatch.operators.enforcement import assess, violations
from segwatch.operators.pairing import sensor_side
from segwatch.schemas import PAIR_COLUMNS, VEHICLE, VIOLATION_COLUMNS
from segwatch.sources.topics import encode_for_topic
from segwatch.streaming.held import stream_lone_entries, stream_pairs
from segwatch.streaming.sinks import TopicSink, started, with_trigger


def detection_stream(messages: DataFrame, sensor: str) -> DataFrame:
    """Decoded detections of a message stream that may come from the sensor (messages without a plate dropped).

    Each side of a join reads the stream for itself. A message that neither holds the
    sensor's name nor escapes any character isn't from it, and needs no parsing.
    """
    if sensor.isalpha():  # a number may be written in several ways
        value = F.col("value").cast("string")
        messages = messages.where(value.contains(sensor) | value.contains("\\"))
    return decode_detections(messages)


def assessed_pair_stream(
    messages: DataFrame, segment: Segment = DEFAULT_SEGMENT, lateness: str = StreamSettings.join_lateness, once: bool = False
) -> DataFrame:
    """Assessed pairs, emitted once each as both detections are in state.

    With ``once``, detections with equal plate, sensor and time are one detection
    that was sent again, and only the first is paired. Detections are remembered
    until the watermark has passed them; from then on one sent again is late, and dropped as such.
    """
    entries = sensor_side(detection_stream(messages, segment.entry_sensor), segment.entry_sensor, "a")
    exits = sensor_side(detection_stream(messages, segment.exit_sensor), segment.exit_sensor, "b")
    return assess(stream_pairs(entries, exits, lateness, segment, once), segment)


def missing_vehicle_stream(messages: DataFrame, segment: Segment = DEFAULT_SEGMENT, lateness: str = StreamSettings.join_lateness) -> DataFrame:
    """Entry messages (partition, offset, plate, ts_ms_a) that no exit has followed in
    time, each as soon as both sensors' watermarks have passed its longest transit."""
    sides = ((segment.entry_sensor, "a"), (segment.exit_sensor, "b"))
    entries, exits = (
        sensor_side(detection_stream(messages, sensor).withColumn("message", F.to_json(F.struct("partition", "offset"))), sensor, suffix, ("message",))
        for sensor, suffix in sides
    )
    message = F.from_json("message_a", "partition int, offset long")
    return stream_lone_entries(entries, exits, lateness, segment).select(message["partition"].alias("partition"), message["offset"].alias("offset"), "plate", "ts_ms_a")


def start_missing_vehicle_alerts(
    messages: DataFrame, folder: str, checkpoint: str, segment: Segment = DEFAULT_SEGMENT, settings: StreamSettings = StreamSettings(), available_now: bool = False
) -> StreamingQuery:
    """Append vehicles that entered but did not leave to a table, so that a patrol can look for them."""
    rows = missing_vehicle_stream(messages, segment, settings.join_lateness)
    writer = rows.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint).queryName("missing_vehicles")
    return started(messages.sparkSession, with_trigger(writer, settings.pairs_trigger, available_now), checkpoint)


def vehicle_messages(pairs: DataFrame) -> DataFrame:
    """all_vehicles messages: key = plate, value = compact JSON of the pair."""
    return encode_for_topic(pairs, "plate", PAIR_COLUMNS)


def violation_messages(pairs: DataFrame) -> DataFrame:
    """violations messages: flagged pairs without the flag."""
    return encode_for_topic(violations(pairs), "plate", VIOLATION_COLUMNS)


def start_vehicle_stream(
    messages: DataFrame,
    sink: TopicSink,
    checkpoint: str,
    segment: Segment = DEFAULT_SEGMENT,
    settings: StreamSettings = StreamSettings(),
    available_now: bool = False,
    once: bool = False,
) -> StreamingQuery:
    """Publish every assessed pair to all_vehicles; with ``once``, no second time for detections sent again."""
    out = vehicle_messages(assessed_pair_stream(messages, segment, settings.join_lateness, once))
    writer = sink.writer(out, checkpoint, "append").queryName(f"{sink.topic}_stream")
    return started(messages.sparkSession, with_trigger(writer, settings.pairs_trigger, available_now), checkpoint, clean_at_once=not available_now)


def start_violation_stream(
    messages: DataFrame,
    sink: TopicSink,
    checkpoint: str,
    segment: Segment = DEFAULT_SEGMENT,
    settings: StreamSettings = StreamSettings(),
    available_now: bool = False,
) -> StreamingQuery:
    """Publish every violation to the violations topic."""
    out = violation_messages(assessed_pair_stream(messages, segment, settings.join_lateness))
    writer = sink.writer(out, checkpoint, "append").queryName(f"{sink.topic}_stream")
    return started(messages.sparkSession, with_trigger(writer, settings.violations_trigger, available_now), checkpoint, clean_at_once=not available_now)


def violations_from_pair_messages(pair_messages: DataFrame) -> DataFrame:
    """violations messages from a stream of all_vehicles messages (key, value):
    the flagged pairs, re-encoded without the flag. Reading the published pairs
    avoids a second stream-stream join and its state."""
    d = F.from_json(F.col("value").cast("string"), VEHICLE).alias("d")
    pairs = pair_messages.select(d).select("d.*")
    return violation_messages(pairs)


def start_violations_from_pairs(
    pair_messages: DataFrame,
    sink: TopicSink,
    checkpoint: str,
    settings: StreamSettings = StreamSettings(),
    available_now: bool = False,
) -> StreamingQuery:
    """Publish violations derived from the all_vehicles stream (own checkpoint)."""
    writer = sink.writer(violations_from_pair_messages(pair_messages), checkpoint, "append").queryName(
        f"{sink.topic}_from_pairs"
    )
    return started(pair_messages.sparkSession, with_trigger(writer, settings.violations_trigger, available_now), checkpoint)

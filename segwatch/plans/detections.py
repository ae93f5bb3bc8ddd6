"""Jobs over the raw detection topic: ingest, quarantine, data quality and sensor health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwatch.config import DEFAULT_SEGMENT, Segment
from segwatch.functions.time import MS_PER_SECOND, to_millis, utc_day, utc_hour_of_day
from segwatch.operators.decode import detections, distinct_messages, rejection_reason
from segwatch.operators.scan import balanced_chunks, exclusive_running_max, previous_value
from segwatch.operators.sketches import frequent_items
from segwatch.sources.tables import radar_messages

DETECTION_COLUMNS = ["partition", "offset", "plate", "radar_id", "ts_ms", "event_time"]

# Standard plate form: two capital letters, hyphen, 100 to 999, hyphen, two capital letters.
STANDARD_PLATE = r"\A[A-Z]{2}-[1-9][0-9]{2}-[A-Z]{2}\z"

# Arrival lag bands, upper bounds exclusive, in milliseconds.
LAG_BANDS = (("<1s", 1_000), ("<1m", 60_000), ("<15m", 900_000), ("<1h", 3_600_000), ("<1d", 86_400_000))

LATE_AFTER_MS = 15 * 60 * 1000


def detection_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct decoded detection messages with partition, offset and message timestamp."""
    return detections(radar_messages(spark, base_dir))


def paired_sensor_detections(dets: DataFrame, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Detections of the entry or exit sensor (exact ids) with a usable event time."""
    return dets.where(
        F.col("radar_id").isin(segment.entry_sensor, segment.exit_sensor) & F.col("event_time").isNotNull()
    )


def detection_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The detections table: one row per distinct message with a plate.

    Columns: partition, offset, plate, radar_id, ts_ms, event_time.
    """
    return detection_table(spark, base_dir).select(*DETECTION_COLUMNS)


def write_detections(dets: DataFrame, path: str, mode: str = "append") -> None:
    """Append decoded detections to a Parquet table partitioned by UTC day of
    event time, so that later jobs prune whole days."""
    (
        dets.withColumn("day", F.coalesce(utc_day("ts_ms").cast("string"), F.lit("unknown")))
        .write.mode(mode)
        .partitionBy("day")
        .parquet(path)
    )


def rejected_messages(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Quarantine: messages that yield no usable detection, with the first reason.

    Columns: partition, offset, reason, value (UTF-8 text).
    """
    msgs = rejection_reason(
        radar_messages(spark, base_dir).select("topic", "partition", "offset", "value"),
        sensors=(segment.entry_sensor, segment.exit_sensor),
    ).where(F.col("reason").isNotNull())
    return distinct_messages(msgs).select(
        "partition", "offset", "reason", F.col("value").cast("string").alias("value")
    )


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected messages to a quarantine table partitioned by reason."""
    rejected.write.mode("append").partitionBy("reason").parquet(path)


def duplicate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads delivered under two or more distinct offsets (producer retries).

    Columns: value, copies, first_at, last_at. Distinct messages are found
    first (a shuffle on the message id); the per-value counts are then
    aggregated partially before the second shuffle, so a payload repeated very
    often still moves one partial row per task.
    """
    msgs = (
        radar_messages(spark, base_dir)
        .select("topic", "partition", "offset", "timestamp", "value")
        .where(F.col("value").isNotNull() & (F.length("value") > 0))
    )
    return (
        distinct_messages(msgs)
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
        .where(F.col("copies") >= 2)
        .select(F.col("value").cast("string").alias("value"), "copies", "first_at", "last_at")
    )


def plate_format_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded detections whose plate is not in the standard form, exactly as sent.

    Columns: partition, offset, plate, radar_id.
    """
    return (
        detection_table(spark, base_dir)
        .where(~F.col("plate").rlike(STANDARD_PLATE))
        .select("partition", "offset", "plate", "radar_id")
    )


def sensor_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor health per UTC day and sensor id as sent (null is its own group).

    Columns: day, radar_id, detections, distinct_plates, unreadable.
    """
    dets = detection_table(spark, base_dir).where(F.col("event_time").isNotNull())
    return dets.groupBy(utc_day("ts_ms").alias("day"), "radar_id").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct("plate").alias("distinct_plates"),
        F.count_if(F.col("plate") == "").alias("unreadable"),
    )


def hourly_volume_profile(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Daily traffic curve: detections per UTC hour of day and sensor.

    Columns: hour, radar_id, detections, unreadable.
    """
    dets = paired_sensor_detections(detection_table(spark, base_dir), segment)
    return dets.groupBy(utc_hour_of_day("ts_ms").alias("hour"), "radar_id").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_if(F.col("plate") == "").alias("unreadable"),
    )


def lag_band(lag_ms) -> F.Column:
    expr = F.when(lag_ms < 0, F.lit("negative"))
    for label, bound in LAG_BANDS:
        expr = expr.when(lag_ms < bound, F.lit(label))
    return expr.otherwise(F.lit(">=1d"))


def arrival_lag_profile(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """How late detections reach the topic, per sensor, in lag bands that
    matter for the stream watermarks (1 minute, 15 minutes).

    Columns: radar_id, band, messages, max_lag_ms.
    """
    dets = paired_sensor_detections(detection_table(spark, base_dir), segment)
    lag = (to_millis("timestamp") - F.col("ts_ms")).alias("lag_ms")
    return (
        dets.select("radar_id", lag)
        .groupBy("radar_id", lag_band(F.col("lag_ms")).alias("band"))
        .agg(F.count(F.lit(1)).alias("messages"), F.max("lag_ms").alias("max_lag_ms"))
    )


def late_detection_flags(dets: DataFrame, late_after_ms: int = LATE_AFTER_MS, max_chunk_rows: int = 1_000_000):
    """Entry/exit detections with ``behind_ms``: how far the event time lies
    behind the newest event time of the same sensor among messages that
    arrived strictly earlier (order: timestamp, partition, offset), and
    ``late`` when that exceeds ``late_after_ms``.

    Arrival time is cut into balanced chunks (minutes, split further when
    busy), so a backlog delivered in one burst is spread over many tasks."""
    chunked = balanced_chunks(dets, ["radar_id"], to_millis("timestamp"), 60 * MS_PER_SECOND, max_chunk_rows)
    scanned = exclusive_running_max(
        chunked,
        group_cols=["radar_id"],
        chunk=F.col("_chunk"),
        order_cols=["timestamp", "partition", "offset"],
        value_col="ts_ms",
        out_col="_newest_before",
    ).drop("_chunk")
    behind = F.col("_newest_before") - F.col("ts_ms")
    return (
        scanned.withColumn("behind_ms", behind)
        .withColumn("late", F.coalesce(behind > late_after_ms, F.lit(False)))
        .drop("_newest_before")
    )


def late_detections(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Detections more than 15 minutes behind their sensor's newest event time
    at arrival; a watermarked stream may drop them.

    Columns: partition, offset, radar_id, ts_ms, behind_ms.
    """
    dets = paired_sensor_detections(detection_table(spark, base_dir), segment)
    return late_detection_flags(dets).where("late").select("partition", "offset", "radar_id", "ts_ms", "behind_ms")


def sensor_gaps(
    spark: SparkSession,
    base_dir: str,
    start_ms: int = 1_735_689_600_000,
    end_ms: int = 1_767_225_600_000,
    min_gap_ms: int = 900_000,
    segment: Segment = DEFAULT_SEGMENT,
) -> DataFrame:
    """Periods longer than ``min_gap_ms`` in which a sensor reported nothing,
    over event times in [start_ms, end_ms) (default: the year 2025 UTC).

    Columns: radar_id, gap_start_ms, gap_end_ms, gap_ms.
    """
    dets = paired_sensor_detections(detection_table(spark, base_dir), segment).where(
        (F.col("ts_ms") >= start_ms) & (F.col("ts_ms") < end_ms)
    )
    hour = F.floor(F.col("ts_ms") / 3_600_000)
    times = dets.select("radar_id", "ts_ms").distinct()
    with_prev = previous_value(times, ["radar_id"], hour, "ts_ms", "gap_start_ms")
    return (
        with_prev.where(F.col("ts_ms") - F.col("gap_start_ms") > min_gap_ms)
        .select("radar_id", "gap_start_ms", F.col("ts_ms").alias("gap_end_ms"))
        .withColumn("gap_ms", F.col("gap_end_ms") - F.col("gap_start_ms"))
    )


def approx_distinct_plates_daily(
    spark: SparkSession, base_dir: str, rsd: float = 0.01, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Distinct plates per UTC day and sensor, estimated with HyperLogLog++
    (relative standard deviation ``rsd``) instead of exact counting.

    Columns: day, radar_id, plates_estimate.
    """
    dets = detection_table(spark, base_dir).where(
        F.col("event_time").isNotNull() & F.col("radar_id").isin(segment.entry_sensor, segment.exit_sensor)
    )
    return dets.groupBy(utc_day("ts_ms").alias("day"), "radar_id").agg(
        F.approx_count_distinct("plate", rsd).alias("plates_estimate")
    )


def approx_frequent_plates(
    spark: SparkSession, base_dir: str, min_share: float = 0.0075, error_share: float = 0.0005
) -> DataFrame:
    """Plates holding at least about one percent of all detections, from a
    bounded-memory sketch (see ``segwatch.operators.sketches``).

    With the defaults every plate above 1 % appears, none at or below 0.5 %
    does, and every estimate is within 0.05 % of all detections.

    Columns: plate, detections_estimate.
    """
    dets = detection_table(spark, base_dir)
    return frequent_items(dets, "plate", min_share, error_share).select(
        F.col("item").alias("plate"), F.col("estimate").alias("detections_estimate")
    )


def exit_only_plates_daily(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Plates seen at the exit sensor on a UTC day without any entry detection
    that day, which points at blind spots of the entry sensor. The unreadable
    plate is left out (it says nothing about a vehicle).

    Columns: day, plate, exits (exit detections of the plate that day).
    Both sides are aggregated to one row per (day, plate) before the anti-join.
    """
    dets = paired_sensor_detections(detection_table(spark, base_dir), segment).where(F.col("plate") != "")
    day = utc_day("ts_ms").alias("day")
    exits = (
        dets.where(F.col("radar_id") == segment.exit_sensor).groupBy(day, "plate").agg(F.count(F.lit(1)).alias("exits"))
    )
    entries = dets.where(F.col("radar_id") == segment.entry_sensor).select(day, "plate").distinct()
    return exits.join(entries, ["day", "plate"], "left_anti").select("day", "plate", "exits")


def sensor_clock_skew(spark: SparkSession, base_dir: str, accuracy: int = 10_000, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Per UTC day of event time and sensor: the median and 95th percentile of
    (message timestamp - event time) in milliseconds, from bounded-memory
    quantile summaries. A median drifting away from a few hundred
    milliseconds points at a sensor clock going wrong rather than at late
    delivery, which shows in the upper percentile.

    Columns: day, radar_id, messages, median_lag_ms, p95_lag_ms.
    """
    dets = paired_sensor_detections(detection_table(spark, base_dir), segment)
    lag = (to_millis("timestamp") - F.col("ts_ms")).alias("lag_ms")
    q = F.percentile_approx("lag_ms", [0.5, 0.95], accuracy)
    return (
        dets.select(utc_day("ts_ms").alias("day"), "radar_id", lag)
        .groupBy("day", "radar_id")
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
        .select("day", "radar_id", "messages", F.col("q")[0].alias("median_lag_ms"), F.col("q")[1].alias("p95_lag_ms"))
    )

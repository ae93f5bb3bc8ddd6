"""Pairing of entry and exit detections of the same plate.

A pair is an entry ``a`` and an exit ``b`` with byte-equal plates and
``0 < ts_b - ts_a <= max_transit_ms``. Every combination counts (a plate that
passes twice in the window also pairs its first entry with its second exit).

Spark has no range join, so the time range becomes an equi-join key. An entry has
the bucket of its time, and an exit those of its time and of ``W = max_transit_ms``
before it, so each pair meets in exactly one bucket. Buckets span several ``W``, so that
most exits have a single one and are shuffled and kept once. Plates listed as hot (the
unreadable plate) are further split by a salt taken from the entry time; their
exits are copied to every salt, and their buckets span one ``W``. The same keys serve the batch join and the
streams, where they also spread the state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwatch.config import DEFAULT_SEGMENT, Segment

#: Longest transits that a bucket spans.
BUCKET_TRANSITS = 4


def sensor_side(detections: DataFrame, sensor: str, suffix: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Detections of one sensor (exact id) with a usable event time, columns
    suffixed: plate, ts_ms_<suffix>, event_time_<suffix>, then ``extra`` columns
    suffixed too. Other sensor ids are ignored."""
    return detections.where((F.col("radar_id") == F.lit(sensor)) & F.col("event_time").isNotNull()).select(
        F.col("plate"),
        F.col("ts_ms").alias(f"ts_ms_{suffix}"),
        F.col("event_time").alias(f"event_time_{suffix}"),
        *[F.col(c).alias(f"{c}_{suffix}") for c in extra],
    )


def _is_hot(plate: Column, segment: Segment) -> Column:
    if not segment.hot_plates:
        return F.lit(False)
    return plate.isin(*segment.hot_plates)


def bucket_span(segment: Segment) -> Column:
    """Milliseconds that a bucket of the row's plate spans."""
    return F.when(_is_hot(F.col("plate"), segment), segment.max_transit_ms).otherwise(BUCKET_TRANSITS * segment.max_transit_ms)


def entry_keys(entries: DataFrame, segment: Segment = DEFAULT_SEGMENT, ts: str = "ts_ms_a") -> DataFrame:
    """Entries with their single join bucket and salt."""
    salts = max(1, segment.hot_plate_salts)
    return entries.withColumn("_bucket", F.floor(F.col(ts) / bucket_span(segment))).withColumn(
        "_salt",
        F.when(_is_hot(F.col("plate"), segment), F.pmod(F.xxhash64(F.col(ts)), F.lit(salts))).otherwise(
            F.lit(0).cast("long")
        ),
    )


def exit_keys(exits: DataFrame, segment: Segment = DEFAULT_SEGMENT, ts: str = "ts_ms_b") -> DataFrame:
    """Exits listed under each bucket in which an entry may precede them, and for hot
    plates under every salt."""
    salts = max(1, segment.hot_plate_salts)
    buckets = [F.floor(time / bucket_span(segment)) for time in (F.col(ts), F.col(ts) - segment.max_transit_ms)]
    salt_list = F.when(
        _is_hot(F.col("plate"), segment), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))
    ).otherwise(F.array(F.lit(0).cast("long")))
    return exits.withColumn("_bucket", F.explode(F.array_distinct(F.array(*buckets)))).withColumn(
        "_salt", F.explode(salt_list)
    )


def transit_condition(segment: Segment, ts_a: str = "e.ts_ms_a", ts_b: str = "x.ts_ms_b") -> Column:
    """0 < ts_b - ts_a <= max_transit_ms."""
    gap = F.col(ts_b) - F.col(ts_a)
    return (gap > 0) & (gap <= segment.max_transit_ms)


def pair_detections(
    entries: DataFrame,
    exits: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    how: str = "inner",
) -> DataFrame:
    """Join entries (plate, ts_ms_a, ...) with exits (plate, ts_ms_b, ...).

    ``how`` is ``inner`` (all pairs, columns of both sides with one plate) or
    ``left_anti`` (entries that no exit follows in time).
    """
    e = entry_keys(entries, segment).alias("e")
    x = exit_keys(exits, segment).alias("x")
    cond = (
        (F.col("e.plate") == F.col("x.plate"))
        & (F.col("e._bucket") == F.col("x._bucket"))
        & (F.col("e._salt") == F.col("x._salt"))
        & transit_condition(segment)
    )
    joined = e.join(x, cond, how)
    if how == "left_anti":
        return joined.drop("_bucket", "_salt")
    left = [F.col(f"e.{c}") for c in entries.columns]
    right = [F.col(f"x.{c}") for c in exits.columns if c != "plate"]
    return joined.select(*left, *right)


def pair_messages(
    decoded: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    extra: tuple[str, ...] = (),
    partitions: int | None = None,
) -> DataFrame:
    """All pairs of a decoded message table that may still hold verbatim copies
    (same topic, partition and offset), with one scan and one shuffle.

    Entries and exits are keyed in one frame and partitioned once by (plate,
    bucket, salt). Copies have equal content and therefore equal keys, so they
    are dropped inside each partition by an aggregation on the keys and the
    message id; the side (entry or exit) is an aggregate value there, so the
    two sides split off only after the shared shuffle and the join runs on the
    same partitioning. ``decoded`` needs topic, partition, offset, plate,
    radar_id, ts_ms, event_time and the ``extra`` columns (fixed-width types).
    Output: plate, ts_ms_a, event_time_a, extra_a..., ts_ms_b, event_time_b, extra_b...
    """
    n = partitions or int(decoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = segment.max_transit_ms
    salts = max(1, segment.hot_plate_salts)
    ids = ["topic", "partition", "offset"]
    values = [c for c in extra if c not in ids]
    is_entry = F.col("radar_id") == F.lit(segment.entry_sensor)
    rows = decoded.where(
        F.col("radar_id").isin(segment.entry_sensor, segment.exit_sensor) & F.col("event_time").isNotNull()
    ).select(
        "plate",
        *ids,
        F.when(is_entry, F.lit(0)).otherwise(F.lit(1)).alias("_side"),
        F.col("ts_ms").alias("_ts"),
        F.col("event_time").alias("_event_time"),
        *values,
    )
    bucket = F.floor(F.col("_ts") / w)
    own_salt = F.pmod(F.xxhash64(F.col("_ts")), F.lit(salts))
    all_salts = F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))
    keyed = rows.withColumn(
        "_bucket", F.explode(F.when(F.col("_side") == 0, F.array(bucket)).otherwise(F.array(bucket, bucket - 1)))
    ).withColumn(
        "_salt",
        F.explode(
            F.when(
                _is_hot(F.col("plate"), segment),
                F.when(F.col("_side") == 0, F.array(own_salt)).otherwise(all_salts),
            ).otherwise(F.array(F.lit(0).cast("long")))
        ),
    )
    keys = ["plate", "_bucket", "_salt"]
    distinct = (
        keyed.repartition(n, *keys)
        .groupBy(*keys, *ids)
        .agg(
            F.max("_side").alias("_side"),
            F.max("_ts").alias("_ts"),
            F.max("_event_time").alias("_event_time"),
            *[F.max(c).alias(c) for c in values],
        )
    )

    def side(code: int, suffix: str) -> DataFrame:
        return distinct.where(F.col("_side") == code).select(
            *keys,
            F.col("_ts").alias(f"ts_ms_{suffix}"),
            F.col("_event_time").alias(f"event_time_{suffix}"),
            *[F.col(c).alias(f"{c}_{suffix}") for c in extra],
        )

    e = side(0, "a").alias("e")
    x = side(1, "b").alias("x")
    cond = (
        (F.col("e.plate") == F.col("x.plate"))
        & (F.col("e._bucket") == F.col("x._bucket"))
        & (F.col("e._salt") == F.col("x._salt"))
        & transit_condition(segment)
    )
    return e.join(x, cond, "inner").select(
        F.col("e.plate"),
        F.col("e.ts_ms_a"),
        F.col("e.event_time_a"),
        *[F.col(f"e.{c}_a") for c in extra],
        F.col("x.ts_ms_b"),
        F.col("x.event_time_b"),
        *[F.col(f"x.{c}_b") for c in extra],
    )

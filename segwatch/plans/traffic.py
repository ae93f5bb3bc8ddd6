"""Jobs over entry traffic: window counts, busiest windows and a volume forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwatch.config import DEFAULT_SEGMENT, Segment
from segwatch.functions.time import MS_PER_DAY, MS_PER_HOUR, utc_day, utc_text
from segwatch.operators.windows import entry_detections, window_counts as count_windows, with_window_text
from segwatch.plans.detections import detection_table
from segwatch.plans.enforcement import top_rows
from segwatch.sources.topics import encode_for_topic
from segwatch.schemas import WINDOW_COUNT


def window_counts(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Entry detections per 30-second tumbling window over the whole history.

    Columns: window_start, window_end, vehicles_at_a.
    """
    return with_window_text(count_windows(detection_table(spark, base_dir), segment))


def encode_window_messages(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Unkeyed traffic_stats messages, one per window."""
    return encode_for_topic(window_counts(spark, base_dir, segment), None, [f.name for f in WINDOW_COUNT.fields])


def top_windows(spark: SparkSession, base_dir: str, n: int = 10, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """The busiest windows at the entry sensor, earliest first on ties."""
    counts = count_windows(detection_table(spark, base_dir), segment)
    order = [F.col("vehicles_at_a").desc(), F.col("window_start_ms").asc()]
    return with_window_text(top_rows(counts, order, n)).select("rank", "window_start", "window_end", "vehicles_at_a")


def daily_peak_windows(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Per UTC day: the busiest window (earliest on ties), its count, the number
    of non-empty windows and the day's entries.

    Columns: day, peak_window_start, peak_vehicles, windows, entries.
    """
    counts = count_windows(detection_table(spark, base_dir), segment).withColumn("day", utc_day("window_start_ms"))
    # max_by over (count, -start) picks the busiest and, on ties, the earliest window.
    peak = F.max_by("window_start_ms", F.struct(F.col("vehicles_at_a"), -F.col("window_start_ms")))
    return (
        counts.groupBy("day")
        .agg(
            peak.alias("peak_ms"),
            F.max("vehicles_at_a").alias("peak_vehicles"),
            F.count(F.lit(1)).alias("windows"),
            F.sum("vehicles_at_a").cast("long").alias("entries"),
        )
        .select("day", utc_text("peak_ms").alias("peak_window_start"), "peak_vehicles", "windows", "entries")
    )


MS_PER_WEEK = 7 * MS_PER_DAY


def hourly_entry_counts(dets: DataFrame, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """(hour_ms, entries) for every hour holding at least one entry."""
    return (
        entry_detections(dets, segment)
        .groupBy((F.floor(F.col("ts_ms") / MS_PER_HOUR) * MS_PER_HOUR).cast("long").alias("hour_ms"))
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def week_slot(hour_ms) -> F.Column:
    """Hour of the week, 0 to 167, counted from Thursday 00:00 UTC (the epoch's weekday)."""
    return F.pmod(F.floor(F.col(hour_ms) / MS_PER_HOUR), F.lit(168)).cast("int")


def traffic_volume_forecast(
    spark: SparkSession, base_dir: str, days: int = 7, half_life_weeks: float = 4.0, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Forecast entries per hour for the ``days`` after the last observed hour.

    The model is the weekly profile over all history; a week counts half as much
    as one ``half_life_weeks`` later. An event time after its message was sent is
    a wrong clock and doesn't move the last hour. Columns: hour_start (UTC text), hour_ms,
    forecast_entries, observed_hours (past hours with traffic that back the estimate).
    """
    found = detection_table(spark, base_dir)
    possible = entry_detections(found, segment).where(F.col("ts_ms") <= F.unix_millis("timestamp"))
    last = possible.agg((F.floor(F.max("ts_ms") / MS_PER_HOUR) * MS_PER_HOUR).cast("long")).first()[0]
    return forecast_hourly(hourly_entry_counts(found, segment), days, half_life_weeks, last)


def forecast_hourly(hourly: DataFrame, days: int = 7, half_life_weeks: float = 4.0, last_hour_ms: int | None = None) -> DataFrame:
    """Forecast (hour_start, hour_ms, forecast_entries, observed_hours) for the ``days`` after
    the last hour of ``hourly`` (hour_ms, entries), or after the one given; later hours are left out.

    Hours without traffic count as zero. Their weights need no rows: the weights
    of all weeks back to the first hour are a geometric series, so a single event
    from decades ago neither costs anything nor changes the estimate.
    """
    first, newest = hourly.agg(F.min("hour_ms"), F.max("hour_ms")).first()
    last = newest if last_hour_ms is None else last_hour_ms
    following = [] if last is None else range(last + MS_PER_HOUR, last + days * MS_PER_DAY + 1, MS_PER_HOUR)
    future = hourly.sparkSession.createDataFrame([(h,) for h in following], "hour_ms long")
    keep = 0.5 ** (1 / half_life_weeks)
    weeks_ago = F.floor((F.lit(last) - F.col("hour_ms")) / MS_PER_WEEK)
    profile = hourly.where(F.col("hour_ms") <= F.lit(last)).groupBy(week_slot("hour_ms").alias("slot")).agg(
        F.sum(F.pow(F.lit(keep), weeks_ago) * F.col("entries")).alias("weighted"), F.count(F.lit(1)).alias("observed_hours")
    )
    # How often the same hour of the week has come since the first hour.
    weeks = F.floor((F.lit(last) - F.lit(first) - F.pmod(F.lit(last) - F.col("hour_ms"), F.lit(MS_PER_WEEK))) / MS_PER_WEEK) + 1
    weights = (1 - F.pow(F.lit(keep), F.greatest(weeks, F.lit(1)))) / (1 - keep)
    return (
        future.join(F.broadcast(profile), week_slot("hour_ms") == F.col("slot"), "left")  # 168 rows at most
        .select(
            utc_text("hour_ms").alias("hour_start"),
            "hour_ms",
            F.coalesce(F.col("weighted") / weights, F.lit(0.0)).alias("forecast_entries"),
            F.coalesce("observed_hours", F.lit(0)).cast("long").alias("observed_hours"),
        )
    )

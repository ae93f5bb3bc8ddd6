"""Jobs on trips and offenders over time: repeat offenders, congestion, incidents, and a history fit to keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwatch.config import DEFAULT_SEGMENT, Segment
from segwatch.functions.speed import assessed_columns
from segwatch.functions.time import MS_PER_HOUR, utc_day
from segwatch.operators.enforcement import assess, entries_and_exits
from segwatch.operators.misreads import nearly_equal_pairs
from segwatch.operators.pairing import pair_detections
from segwatch.operators.scan import most_within
from segwatch.plans.detections import detection_table, late_detection_flags, paired_sensor_detections
from segwatch.plans.enforcement import assessed, nearest_exit_pairs, unmatched_entries, unmatched_exits, violation_list
from segwatch.plans.traffic import week_slot
from segwatch.session import stored


MS_PER_MINUTE = 60_000
#: Tolerances for late events, in minutes, that are compared.
TOLERANCES = (1, 5, 15, 30, 60, 240, 1440)


def hour_of(ts_ms: str) -> F.Column:
    """The epoch millisecond at which the hour began."""
    return (F.floor(F.col(ts_ms) / MS_PER_HOUR) * MS_PER_HOUR).cast("long")


def plate_repeat_offenders(spark: SparkSession, base_dir: str, window_days: int = 30, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Plates with violations on two or more days within ``window_days`` days, and the worst such window.

    The worst window has the most violation days; among equals it is the earliest.
    Columns: plate, days, first_day, last_day, violations, fines_eur.
    """
    day = F.datediff(utc_day("ts_ms_a"), F.lit("1970-01-01").cast("date"))
    daily = (
        violation_list(spark, base_dir, segment)
        .where("plate <> ''")
        .groupBy("plate", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("violations"), F.sum("fine_eur").alias("fines_eur"))
    )
    following = Window.partitionBy("plate").orderBy("day").rangeBetween(0, window_days - 1)
    windows = daily.select(
        "plate",
        F.struct(F.count(F.lit(1)).over(following).alias("days"), (-F.col("day")).alias("earlier")).alias("rank"),
        F.max("day").over(following).alias("last"),
        F.sum("violations").over(following).alias("violations"),
        F.sum("fines_eur").over(following).alias("fines_eur"),
    )
    worst = windows.groupBy("plate").agg(F.max_by(F.struct("rank", "last", "violations", "fines_eur"), "rank").alias("w"))
    return worst.where("w.rank.days >= 2").select(
        "plate",
        "w.rank.days",
        F.date_from_unix_date((-F.col("w.rank.earlier")).cast("int")).alias("first_day"),
        F.date_from_unix_date(F.col("w.last")).alias("last_day"),
        "w.violations",
        "w.fines_eur",
    )


def segment_occupancy(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Per hour, how many vehicles were between the sensors, and most at once.

    Columns: hour_start, vehicles, peak_vehicles, peak_ms (first moment of the peak), vehicle_ms (time spent in the segment).
    """
    trips = nearest_exit_pairs(spark, base_dir, segment).select("ts_ms_a", "ts_ms_b")
    last = F.floor((F.col("ts_ms_b") - 1) / MS_PER_HOUR) * MS_PER_HOUR
    hours = trips.withColumn("hour", F.explode(F.sequence(hour_of("ts_ms_a"), last.cast("long"), F.lit(MS_PER_HOUR).cast("long"))))
    stays = hours.select(
        "hour", F.greatest("ts_ms_a", "hour").alias("start"), F.least(F.col("ts_ms_b"), F.col("hour") + MS_PER_HOUR).alias("end")
    )
    totals = stays.groupBy("hour").agg(F.count(F.lit(1)).alias("vehicles"), F.sum(F.col("end") - F.col("start")).alias("vehicle_ms"))
    steps = stays.select("hour", F.explode(F.create_map(F.col("start"), F.lit(1), F.col("end"), F.lit(-1))).alias("ms", "step"))
    moments = steps.groupBy("hour", "ms").agg(F.sum("step").alias("step"))
    inside = moments.withColumn("inside", F.sum("step").over(Window.partitionBy("hour").orderBy("ms")))
    peak = inside.groupBy("hour").agg(F.max(F.struct("inside", (-F.col("ms")).alias("earlier"))).alias("peak"))
    return totals.join(peak, "hour").select(
        F.timestamp_millis("hour").alias("hour_start"), "vehicles", F.col("peak.inside").alias("peak_vehicles"), (-F.col("peak.earlier")).alias("peak_ms"), "vehicle_ms"
    )


def unusual_travel_times(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Each hour's median travel time against the usual one for that hour of the week, to find incidents.

    Columns: hour_start, trips, median_ms, usual_ms, hours_compared, delay_ms.
    """
    trips = nearest_exit_pairs(spark, base_dir, segment)
    hours = trips.groupBy(hour_of("ts_ms_a").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.median(F.col("ts_ms_b") - F.col("ts_ms_a")).alias("median_ms")
    )
    hours = hours.withColumn("slot", week_slot("hour"))
    usual = hours.groupBy("slot").agg(F.median("median_ms").alias("usual_ms"), F.count(F.lit(1)).alias("hours_compared"))
    return hours.join(usual, "slot").select(
        F.timestamp_millis("hour").alias("hour_start"), "trips", "median_ms", "usual_ms", "hours_compared", (F.col("median_ms") - F.col("usual_ms")).alias("delay_ms")
    )


def anonymised_history(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """All detections, with plates only where the message is part of a violation.

    Violations and traffic counts worked out from these rows equal those of the full history.
    Columns: partition, offset, plate, radar_id, ts_ms, event_time.
    """
    caught = assessed(spark, base_dir, segment, extra=("partition", "offset")).where("violation")
    sides = [caught.select(F.col(f"partition_{x}").alias("partition"), F.col(f"offset_{x}").alias("offset")) for x in "ab"]
    proof = sides[0].unionByName(sides[1]).distinct().withColumn("caught", F.lit(True))
    return detection_table(spark, base_dir).join(proof, ["partition", "offset"], "left").select(
        "partition", "offset", F.when(F.col("caught"), F.col("plate")).alias("plate"), "radar_id", "ts_ms", "event_time"
    )


def misread_plate_pairs(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Trips lost because one sensor misread the plate: an unmatched entry and an unmatched exit whose plates are nearly equal.

    Columns: entry_partition, entry_offset, exit_partition, exit_offset, plate_a, plate_b, ts_ms_a, ts_ms_b, differing, avg_speed_kmh, fine_eur.
    """
    names = {"partition": "{}_partition", "offset": "{}_offset"}
    entries = unmatched_entries(spark, base_dir, segment).withColumnsRenamed({"plate": "plate_a"} | {k: v.format("entry") for k, v in names.items()})
    exits = unmatched_exits(spark, base_dir, segment).withColumnsRenamed({"plate": "plate_b"} | {k: v.format("exit") for k, v in names.items()})
    figures = assessed_columns(segment)
    return nearly_equal_pairs(entries, exits, segment).select(
        "entry_partition", "entry_offset", "exit_partition", "exit_offset", "plate_a", "plate_b", "ts_ms_a", "ts_ms_b", "differing",
        figures["avg_speed_kmh"].alias("avg_speed_kmh"), figures["fine_eur"].alias("fine_eur"),
    )


def watermark_tradeoff(spark: SparkSession, base_dir: str, minutes: tuple[int, ...] = TOLERANCES, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """What each tolerance for late events would cost the pair stream: detections,
    pairs and fines at risk, and the most entries that it would hold at once.

    How far a detection is behind decides for all tolerances at once, so the
    history is scanned and paired a single time. Columns: delay_minutes,
    late_detections, pairs_at_risk, violations_at_risk, fines_at_risk_eur, entries_held.
    """
    dets = stored(paired_sensor_detections(detection_table(spark, base_dir), segment), "detections")
    dets = stored(late_detection_flags(dets).drop("late"), "late-detections")
    delays = spark.createDataFrame([(m,) for m in minutes], "delay_minutes int")

    def late(behind: F.Column) -> F.Column:
        """The tolerances for which a detection so far behind is late."""
        return F.explode(F.filter(F.array(*map(F.lit, minutes)), lambda m: behind > m.cast("long") * MS_PER_MINUTE)).alias("delay_minutes")

    detections = dets.select(late(F.col("behind_ms"))).groupBy("delay_minutes").agg(F.count(F.lit(1)).alias("late_detections"))
    entries, exits = entries_and_exits(dets, segment, ("behind_ms",))
    # Pairs of two detections in time for the smallest tolerance are at no risk, and never built.
    risky = [F.coalesce(F.col(f"behind_ms_{side}") > min(minutes) * MS_PER_MINUTE, F.lit(False)) for side in "ab"]
    pairs = pair_detections(entries.where(risky[0]), exits, segment).unionByName(pair_detections(entries.where(~risky[0]), exits.where(risky[1]), segment))
    pairs = assess(pairs.withColumn("behind", F.greatest("behind_ms_a", "behind_ms_b")), segment, keep=("behind",))
    pairs = pairs.select(late(F.col("behind")), "violation", "fine_eur").groupBy("delay_minutes").agg(
        F.count(F.lit(1)).alias("pairs_at_risk"), F.count_if("violation").alias("violations_at_risk"), F.sum(F.when(F.col("violation"), F.col("fine_eur"))).alias("fines_at_risk_eur")
    )
    spans = {m: m * MS_PER_MINUTE + segment.max_transit_ms for m in minutes}
    held = most_within(entries.select("ts_ms_a"), "ts_ms_a", list(spans.values()))
    held = held.select((F.col("span_ms") / MS_PER_MINUTE - segment.max_transit_ms / MS_PER_MINUTE).cast("int").alias("delay_minutes"), F.col("most").alias("entries_held"))
    found = delays.join(detections, "delay_minutes", "left").join(pairs, "delay_minutes", "left").join(held, "delay_minutes", "left")
    counts = ["late_detections", "pairs_at_risk", "violations_at_risk", "fines_at_risk_eur", "entries_held"]
    return found.select("delay_minutes", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts))

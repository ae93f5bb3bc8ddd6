"""Jobs over the detection history: pairing, assessment, fines and offender reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwatch.config import DEFAULT_SEGMENT, Segment
from segwatch.functions.speed import compliance_pct, mean_of_tenths, tenths
from segwatch.functions.time import utc_day, utc_hour_of_day
from segwatch.operators.enforcement import (
    assess,
    assessed_pairs_from_messages,
    entries_and_exits,
    violations,
)
from segwatch.operators.matching import lifo_matches
from segwatch.operators.pairing import pair_detections, transit_condition
from segwatch.plans.detections import detection_table, late_detection_flags, paired_sensor_detections
from segwatch.schemas import PAIR_COLUMNS, VIOLATION_COLUMNS
from segwatch.session import stored
from segwatch.sources.tables import fine_bands, radar_messages
from segwatch.sources.topics import encode_for_topic



def assessed(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT, extra=()) -> DataFrame:
    """Assessed pairs of the archived detection topic (``extra`` detection columns carried as _a / _b)."""
    return assessed_pairs_from_messages(radar_messages(spark, base_dir), segment, extra)


def assess_pairs(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Every entry paired with each same-plate exit within the longest transit,
    assessed for speed, violation and fine.

    Columns: plate, ts_ms_a, ts_ms_b, avg_speed_kmh, violation, excess_kmh, fine_eur, detected_at.
    """
    return assessed(spark, base_dir, segment)


def violation_list(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Every violation in the history, as the violations topic carries it."""
    return violations(assessed(spark, base_dir, segment))


def encode_vehicle_messages(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """all_vehicles messages: key = plate, value = compact JSON of the assessed pair."""
    return encode_for_topic(assessed(spark, base_dir, segment), "plate", PAIR_COLUMNS)


def encode_violation_messages(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """violations messages: key = plate, value = compact JSON without the flag."""
    return encode_for_topic(violation_list(spark, base_dir, segment), "plate", VIOLATION_COLUMNS)


def _distinct_sides(spark, base_dir, segment):
    entries, exits = entries_and_exits(detection_table(spark, base_dir), segment)
    return entries.dropDuplicates(["plate", "ts_ms_a"]), exits.dropDuplicates(["plate", "ts_ms_b"])


def deduplicated_pairs(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Assessed pairs after collapsing detections with equal (plate, sensor, time),
    so a re-sent message cannot double a fine. Key: plate, ts_ms_a, ts_ms_b."""
    entries, exits = _distinct_sides(spark, base_dir, segment)
    return assess(pair_detections(entries, exits, segment), segment)


def nearest_exit_pairs(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """One assessed trip per passage: each exit takes the latest unmatched entry
    of its plate within the longest transit (see ``operators.matching``)."""
    entries, exits = _distinct_sides(spark, base_dir, segment)
    matches = lifo_matches(entries.select("plate", "ts_ms_a"), exits.select("plate", "ts_ms_b"), segment.max_transit_ms)
    return assess(matches, segment)


def fines_by_band(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Pairs and money per fine amount (0 for compliant pairs)."""
    return (
        assessed(spark, base_dir, segment)
        .groupBy("fine_eur")
        .agg(F.count(F.lit(1)).alias("pairs"), F.max("excess_kmh").alias("max_excess_kmh"))
        .select("fine_eur", "pairs", (F.col("pairs") * F.col("fine_eur")).alias("total_eur"), "max_excess_kmh")
    )


def tariff_intervals(bands: DataFrame) -> DataFrame:
    """(band, lower, upper, fine_eur): a band applies to excess in (lower, upper]."""
    by_lower = Window.orderBy("excess_above_kmh")
    return bands.select(
        "band",
        F.col("excess_above_kmh").alias("lower"),
        F.lead("excess_above_kmh").over(by_lower).alias("upper"),
        F.col("fine_eur").alias("tariff_fine_eur"),
    )


def apply_tariff(viol: DataFrame, bands: DataFrame) -> DataFrame:
    """Each violation with the band whose lower bound is the largest one strictly
    below its excess (null if none) and that band's fine (0 if none).

    Excess has one decimal, so it takes few distinct values; each is matched with
    the tariff once, and the violations join the matches on equality.
    """
    excess = viol.select("excess_kmh").where(F.col("excess_kmh").isNotNull()).distinct()
    below = F.col("excess_kmh") > F.col("lower")
    bounds = tariff_intervals(bands)
    found = excess.join(bounds, below & (F.col("upper").isNull() | (F.col("excess_kmh") <= F.col("upper")))).select("excess_kmh", "band", "tariff_fine_eur")
    return viol.join(found, "excess_kmh", "left").withColumn("fine_eur", F.coalesce("tariff_fine_eur", F.lit(0)).cast("int"))


def fines_with_tariff(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Violations fined from the tariff table instead of the fixed bands.

    Columns: plate, ts_ms_a, ts_ms_b, excess_kmh, band, fine_eur.
    """
    viol = violation_list(spark, base_dir, segment).select("plate", "ts_ms_a", "ts_ms_b", "excess_kmh")
    return apply_tariff(viol, fine_bands(spark, base_dir)).select(
        "plate", "ts_ms_a", "ts_ms_b", "excess_kmh", "band", "fine_eur"
    )


def offender_ledger(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Per plate with a violation: count, fines owed, top speed, first and last offence."""
    return (
        violation_list(spark, base_dir, segment)
        .groupBy("plate")
        .agg(
            F.count(F.lit(1)).alias("violations"),
            F.sum("fine_eur").cast("long").alias("total_fine_eur"),
            F.max("avg_speed_kmh").alias("max_speed_kmh"),
            F.min("ts_ms_a").alias("first_ts_ms"),
            F.max("ts_ms_a").alias("last_ts_ms"),
        )
    )


def top_rows(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n. Each task keeps
    its own top n before one small merge; the rank is numbered on those n rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_offenders(spark: SparkSession, base_dir: str, n: int = 100, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """The plates owing the most in fines."""
    order = [F.col("total_fine_eur").desc(), F.col("violations").desc(), F.col("plate").asc()]
    return top_rows(offender_ledger(spark, base_dir, segment), order, n).select(
        "rank", "plate", "violations", "total_fine_eur", "max_speed_kmh"
    )


def top_speeds(spark: SparkSession, base_dir: str, n: int = 20, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """The fastest assessed pairs."""
    order = [F.col("avg_speed_kmh").desc(), F.col("ts_ms_a"), F.col("ts_ms_b"), F.col("plate")]
    return top_rows(assessed(spark, base_dir, segment), order, n).select(
        "rank", "plate", "ts_ms_a", "ts_ms_b", "avg_speed_kmh", "fine_eur"
    )


def speed_histogram(spark: SparkSession, base_dir: str, bin_kmh: float = 10.0, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Assessed speeds in bins of ``bin_kmh``; absurd speeds form their own bins."""
    bin_start = (F.floor(F.col("avg_speed_kmh") / bin_kmh) * bin_kmh).cast("double")
    return (
        assessed(spark, base_dir, segment)
        .groupBy(bin_start.alias("bin_start_kmh"))
        .agg(F.count(F.lit(1)).alias("pairs"), F.count_if("violation").alias("violations"))
    )


def enforcement_figures(grouped) -> DataFrame:
    """pairs, violations, compliance_pct, fines_eur, mean_speed_kmh, max_speed_kmh per group."""
    moving = F.col("avg_speed_kmh").isNotNull() & (F.col("avg_speed_kmh") != 0)
    agg = grouped.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if("violation").alias("violations"),
        F.sum("fine_eur").cast("long").alias("fines_eur"),
        F.sum(F.when(moving, tenths(F.col("avg_speed_kmh")))).alias("_speed_tenths"),
        F.count_if(moving).alias("_moving"),
        F.max("avg_speed_kmh").alias("max_speed_kmh"),
    )
    return (
        agg.withColumn("compliance_pct", compliance_pct(F.col("pairs"), F.col("violations")))
        .withColumn("mean_speed_kmh", mean_of_tenths(F.col("_speed_tenths"), F.col("_moving")))
        .drop("_speed_tenths", "_moving")
    )


def daily_enforcement_summary(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Per UTC day of entry: pairs, violations, compliance, fines and speeds."""
    grouped = assessed(spark, base_dir, segment).groupBy(utc_day("ts_ms_a").alias("day"))
    return enforcement_figures(grouped).select(
        "day", "pairs", "violations", "compliance_pct", "fines_eur", "mean_speed_kmh", "max_speed_kmh"
    )


def hourly_compliance(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Compliance and fines by UTC hour of day of entry, to plan enforcement."""
    grouped = assessed(spark, base_dir, segment).groupBy(utc_hour_of_day("ts_ms_a").alias("hour"))
    return enforcement_figures(grouped).select("hour", "pairs", "violations", "compliance_pct", "fines_eur")


def approx_speed_quantiles(
    spark: SparkSession, base_dir: str, accuracy: int = 10_000, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Daily median, 85th and 95th percentile of assessed speed, estimated with
    bounded-memory quantile summaries (rank error about 1 / ``accuracy``)."""
    q = F.percentile_approx("avg_speed_kmh", [0.5, 0.85, 0.95], accuracy)
    return (
        assessed(spark, base_dir, segment)
        .groupBy(utc_day("ts_ms_a").alias("day"))
        .agg(F.count(F.lit(1)).alias("pairs"), q.alias("q"))
        .select(
            "day",
            "pairs",
            F.col("q")[0].alias("p50_kmh"),
            F.col("q")[1].alias("p85_kmh"),
            F.col("q")[2].alias("p95_kmh"),
        )
    )


def unmatched_entries(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Entry messages that no exit of the same plate follows within the longest transit."""
    entries, exits = entries_and_exits(detection_table(spark, base_dir), segment, ("partition", "offset"))
    return pair_detections(entries, exits, segment, how="left_anti").select(
        F.col("partition_a").alias("partition"), F.col("offset_a").alias("offset"), "plate", "ts_ms_a"
    )


def unmatched_exits(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Exit messages with no entry of the same plate in the preceding longest transit.

    An exit lies in the time bucket of its entry or in the next one, so entries
    are listed under both and no pair is built. Only distinct entry times count."""
    entries, exits = entries_and_exits(detection_table(spark, base_dir), segment, ("partition", "offset"))
    bucket = F.floor(F.col("ts_ms_a") / segment.max_transit_ms)
    times = entries.select("plate", "ts_ms_a").distinct().withColumn("_bucket", F.explode(F.array(bucket, bucket + 1))).alias("e")
    own = exits.withColumn("_bucket", F.floor(F.col("ts_ms_b") / segment.max_transit_ms)).alias("x")
    same = (F.col("e.plate") == F.col("x.plate")) & (F.col("e._bucket") == F.col("x._bucket"))
    return own.join(times, same & transit_condition(segment), "left_anti").select(
        F.col("partition_b").alias("partition"), F.col("offset_b").alias("offset"), "plate", "ts_ms_b"
    )


def ambiguous_entries(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Entries that pair with two or more exit messages, with the fines those pairs carry."""
    pairs = assessed(spark, base_dir, segment, extra=("partition", "offset"))
    return (
        pairs.groupBy("partition_a", "offset_a", "plate", "ts_ms_a")
        .agg(F.count(F.lit(1)).alias("exits"), F.sum("fine_eur").cast("long").alias("fines_eur"))
        .where(F.col("exits") >= 2)
        .select(
            F.col("partition_a").alias("partition"),
            F.col("offset_a").alias("offset"),
            "plate",
            "ts_ms_a",
            "exits",
            "fines_eur",
        )
    )


def late_pairs_backfill(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Assessed pairs whose entry or exit arrived more than 15 minutes behind its
    sensor's newest event time, which a watermarked stream may have dropped.

    Late entries meet all exits, entries in time meet late exits; the many pairs
    that are in time on both sides are never built."""
    dets = stored(paired_sensor_detections(detection_table(spark, base_dir), segment), "detections")
    flagged = stored(late_detection_flags(dets), "late-detections")
    entries, exits = entries_and_exits(flagged, segment, ("late",))
    late = pair_detections(entries.where("late_a"), exits, segment)
    in_time = pair_detections(entries.where("NOT late_a"), exits.where("late_b"), segment)
    return assess(late.unionByName(in_time), segment).select(*PAIR_COLUMNS)


def monthly_fine_revenue(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Fines issued per UTC calendar month of entry and fine amount, for budget reporting.

    Columns: month (first day of the month), fine_eur, violations, total_eur.
    """
    viol = violation_list(spark, base_dir, segment)
    month = F.trunc(utc_day("ts_ms_a"), "month")
    return (
        viol.groupBy(month.alias("month"), "fine_eur")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select("month", "fine_eur", "violations", (F.col("violations") * F.col("fine_eur")).alias("total_eur"))
    )


def write_assessed_pairs(pairs: DataFrame, path: str, mode: str = "append") -> None:
    """Write assessed pairs partitioned by UTC day of entry (``day=yyyy-MM-dd``),
    so reports over a date range read only those days."""
    pairs.withColumn("day", utc_day("ts_ms_a").cast("string")).write.mode(mode).partitionBy("day").parquet(path)

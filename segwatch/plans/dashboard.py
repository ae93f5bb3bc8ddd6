"""Jobs over the archived result topics: the dashboard's figures, lists and exports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwatch.config import (
    DEFAULT_SEGMENT,
    LISTED_ROWS,
    RETAINED_PAIRS,
    RETAINED_VIOLATIONS,
    RETAINED_WINDOW_UPDATES,
    SHORT_WINDOW_LIST,
    Segment,
)
from segwatch.functions.speed import assessed_columns, half_up_div, mean_of_tenths, tenths
from segwatch.functions.time import utc_day
from segwatch.operators.results import (
    FIGURE_COLUMNS,
    newest_pairs_first,
    newest_updates_first,
    oldest_pairs_first,
    alert_flags,
    dashboard_figures,
    decode_topic,
    merge_window_updates,
    one_decimal_text,
    replay,
    summarize_pairs,
)
from segwatch.operators.decode import is_json_object
from segwatch.sources.tables import result_messages

# Display labels of the dashboard tables and of the CSV export.
VIOLATION_LABELS = {
    "plate": "Plate",
    "avg_speed_kmh": "Speed (km/h)",
    "excess_kmh": "Excess (km/h)",
    "fine_eur": "Fine (EUR)",
    "detected_at": "Detected at",
}
VEHICLE_LABELS = {
    "plate": "Plate",
    "avg_speed_kmh": "Speed (km/h)",
    "violation": "Violation",
    "detected_at": "Detected at",
}
WINDOW_LABELS = {"window_start": "Window start", "window_end": "Window end", "vehicles_at_a": "Vehicles / window"}


def result_source_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three result topics from the earliest offset, each message once, tagged by topic."""
    return replay(result_messages(spark, base_dir))


def vehicle_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the archived all_vehicles topic."""
    return decode_topic(result_source_replay(spark, base_dir), "all_vehicles")


def violation_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the archived violations topic."""
    return decode_topic(result_source_replay(spark, base_dir), "violations")


def window_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the archived traffic_stats changelog, not merged."""
    return decode_topic(result_source_replay(spark, base_dir), "traffic_stats")


def latest_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One final count per window from the changelog.

    Columns: window_start, window_end, vehicles_at_a, updates.
    """
    return merge_window_updates(window_updates(spark, base_dir))


def labelled(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rename columns to their display labels, keeping the listed ones in order."""
    return df.select(*[F.col(c).alias(label) for c, label in labels.items()])


def newest(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; each task keeps its own top n before one small merge."""
    return df.orderBy(*order).limit(n)


def retain_latest_pairs(spark: SparkSession, base_dir: str, n: int = RETAINED_PAIRS) -> DataFrame:
    """The newest archived pairs, as the dashboard retains them."""
    return newest(vehicle_results(spark, base_dir), newest_pairs_first(), n)


def recent_vehicles(spark: SparkSession, base_dir: str, n: int = LISTED_ROWS) -> DataFrame:
    """The newest pairs for the dashboard list (labels in ``VEHICLE_LABELS``)."""
    return newest(vehicle_results(spark, base_dir), newest_pairs_first(), n).select(*VEHICLE_LABELS)


def recent_violations(spark: SparkSession, base_dir: str, n: int = LISTED_ROWS) -> DataFrame:
    """The newest archived violations for the dashboard list (labels in ``VIOLATION_LABELS``)."""
    return newest(violation_results(spark, base_dir), newest_pairs_first(), n).select(*VIOLATION_LABELS)


def recent_windows(spark: SparkSession, base_dir: str, n: int = LISTED_ROWS) -> DataFrame:
    """The newest window-count updates, unmerged (labels in ``WINDOW_LABELS``)."""
    return newest(window_updates(spark, base_dir), newest_updates_first(), n).select(*WINDOW_LABELS)


def window_labels(spark: SparkSession, base_dir: str, n: int = SHORT_WINDOW_LIST) -> DataFrame:
    """Short 'HH:MM:SS → HH:MM:SS' labels of the newest window updates."""
    dash = F.lit("—")

    def tail(c):
        return F.coalesce(F.substring(F.col(c), -8, 8), dash)

    return newest(window_updates(spark, base_dir), newest_updates_first(), n).select(
        F.concat(tail("window_start"), F.lit(" → "), tail("window_end")).alias("label"),
        F.coalesce(F.col("vehicles_at_a").cast("string"), dash).alias("vehicles"),
    )


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard figures over every archived pair; pairs and violations over the same rows."""
    return dashboard_figures(vehicle_results(spark, base_dir))


def kpi_alerts(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """The four alert flags from the summary figures."""
    return alert_flags(kpi_summary(spark, base_dir), segment.limit_kmh)


def dashboard_refresh(spark: SparkSession, base_dir: str, n: int = RETAINED_PAIRS) -> DataFrame:
    """Replay the result topics, decode each with its own schema, and compute the
    figures over the ``n`` newest pairs."""
    pairs = decode_topic(replay(result_messages(spark, base_dir)), "all_vehicles")
    return dashboard_figures(newest(pairs, newest_pairs_first(), n))


def kpi_independent_tails(
    spark: SparkSession, base_dir: str, pairs_cap: int = RETAINED_PAIRS, violations_cap: int = RETAINED_VIOLATIONS
) -> DataFrame:
    """The original dashboard's figures: pairs and violations capped independently
    (violations from the violations topic), so compliance can go negative."""
    replayed = replay(result_messages(spark, base_dir))
    pairs = decode_topic(replayed, "all_vehicles")
    viol = decode_topic(replayed, "violations")
    tail = newest(pairs, newest_pairs_first(), pairs_cap)
    none = F.lit(None).cast("double")
    rows = (
        pairs.select(F.lit(1).alias("is_pair"), F.lit(0).alias("is_violation"), none.alias("tail_speed"))
        .unionByName(viol.select(F.lit(0).alias("is_pair"), F.lit(1).alias("is_violation"), none.alias("tail_speed")))
        .unionByName(tail.select(F.lit(0).alias("is_pair"), F.lit(0).alias("is_violation"), F.col("avg_speed_kmh").alias("tail_speed")))
    )
    moving = F.col("tail_speed").isNotNull() & (F.col("tail_speed") != 0)
    agg = rows.agg(
        F.least(F.coalesce(F.sum("is_pair"), F.lit(0)), F.lit(pairs_cap)).cast("long").alias("pairs"),
        F.least(F.coalesce(F.sum("is_violation"), F.lit(0)), F.lit(violations_cap)).cast("long").alias("violations"),
        F.sum(F.when(moving, tenths(F.col("tail_speed")))).alias("_tenths"),
        F.count_if(moving).alias("_moving"),
        F.max(F.when(moving, F.col("tail_speed"))).alias("_max"),
    )
    p = F.greatest(F.col("pairs"), F.lit(1))
    compliance = half_up_div((p - F.col("violations")) * 1000, p).cast("double") / 10.0
    return agg.select(
        "pairs",
        "violations",
        compliance.alias("compliance_pct"),
        mean_of_tenths(F.col("_tenths"), F.col("_moving")).alias("mean_speed_kmh"),
        F.coalesce(F.col("_max"), F.lit(0.0)).alias("max_speed_kmh"),
    )


def feed_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """When the last pair arrived, and LIVE once any pair has arrived, else WAITING."""
    return (
        vehicle_results(spark, base_dir)
        .agg(F.max("received_at").alias("last_pair_at"), F.count(F.lit(1)).alias("_n"))
        .select("last_pair_at", F.when(F.col("_n") > 0, "LIVE").otherwise("WAITING").alias("status"))
    )


def display_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each archived violation's speed, excess and fine as display text ('112.5', '68 €')."""
    return violation_results(spark, base_dir).select(
        "partition",
        "offset",
        one_decimal_text(F.col("avg_speed_kmh")).alias("speed_text"),
        one_decimal_text(F.col("excess_kmh")).alias("excess_text"),
        F.concat(F.col("fine_eur").cast("string"), F.lit(" €")).alias("fine_text"),
    )


def result_audit(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Each archived pair message checked against the speed, violation and fine rules."""
    pairs = vehicle_results(spark, base_dir)
    gap = F.try_subtract("ts_ms_b", "ts_ms_a")
    valid = gap.isNotNull() & (gap > 0) & (gap <= segment.max_transit_ms)
    expected = {f"expected_{k}": F.when(valid, v) for k, v in assessed_columns(segment).items()}
    names = {
        "expected_avg_speed_kmh": "expected_speed_kmh",
        "expected_violation": "expected_violation",
        "expected_excess_kmh": "expected_excess_kmh",
        "expected_fine_eur": "expected_fine_eur",
        "expected_detected_at": "expected_detected_at",
    }
    checked = pairs.select("partition", "offset", *pairs.columns[3:], *[c.alias(names[k]) for k, c in expected.items()])
    same = [
        F.col("expected_speed_kmh") == F.col("avg_speed_kmh"),
        F.col("expected_violation") == F.col("violation"),
        F.col("expected_excess_kmh") == F.col("excess_kmh"),
        F.col("expected_fine_eur") == F.col("fine_eur"),
        F.col("expected_detected_at") == F.col("detected_at"),
    ]
    consistent = same[0]
    for s in same[1:]:
        consistent = consistent & s
    return checked.select(
        "partition", "offset", *names.values(), F.coalesce(consistent, F.lit(False)).alias("consistent")
    )


def violation_topic_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged pairs of all_vehicles that never reached the violations topic, with copies."""
    replayed = replay(result_messages(spark, base_dir))
    triple = ["plate", "ts_ms_a", "ts_ms_b"]
    flagged = decode_topic(replayed, "all_vehicles").where(
        F.col("violation") & F.col("plate").isNotNull() & F.col("ts_ms_a").isNotNull() & F.col("ts_ms_b").isNotNull()
    )
    published = decode_topic(replayed, "violations").select(*triple).where(
        F.col("plate").isNotNull() & F.col("ts_ms_a").isNotNull() & F.col("ts_ms_b").isNotNull()
    )
    return flagged.join(published, triple, "left_anti").groupBy(*triple).agg(F.count(F.lit(1)).alias("copies"))


def daily_result_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard figures per UTC day of entry over the archived pairs."""
    pairs = vehicle_results(spark, base_dir).where(F.col("ts_ms_a").isNotNull())
    return summarize_pairs(pairs.groupBy(utc_day("ts_ms_a").alias("day"))).select(
        "day", *FIGURE_COLUMNS, "fines_eur"
    )


def running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages received per result topic whose value is a JSON object, uncapped."""
    replayed = replay(result_messages(spark, base_dir))
    return replayed.where(is_json_object(F.col("value"))).groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


def violation_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every archived violation, oldest first, in the export's column order."""
    return violation_results(spark, base_dir).orderBy(*oldest_pairs_first()).select(*VIOLATION_LABELS)


def violation_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """All archived violations, oldest first: the rows that ``export_violations_csv`` writes."""
    return violation_export_rows(spark, base_dir)


def export_violations_csv(rows: DataFrame, out_dir: str, now: datetime | None = None) -> str:
    """Write ``rows`` as a folder of UTF-8 CSV part files with one labelled
    header line and no index, named violations_<YYYYmmdd_HHMMSS>. Returns the folder."""
    stamp = (now or datetime.now(timezone.utc)).strftime("%Y%m%d_%H%M%S")
    path = f"{out_dir.rstrip('/')}/violations_{stamp}"
    # Text stays as it is: blanks are kept and quotes are doubled, as CSV readers expect.
    as_is = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "encoding": "UTF-8"}
    labelled(rows, VIOLATION_LABELS).write.mode("error").options(header=True, **as_is).csv(path)
    return path


def retained_results(
    spark: SparkSession,
    base_dir: str,
    pairs: int = RETAINED_PAIRS,
    violations: int = RETAINED_VIOLATIONS,
    window_updates_kept: int = RETAINED_WINDOW_UPDATES,
) -> dict[str, DataFrame]:
    """The dashboard's retained rows of each result topic, each cut independently:
    the newest pairs, the newest violations and the newest window updates."""
    replayed = replay(result_messages(spark, base_dir))
    return {
        "all_vehicles": newest(decode_topic(replayed, "all_vehicles"), newest_pairs_first(), pairs),
        "violations": newest(decode_topic(replayed, "violations"), newest_pairs_first(), violations),
        "traffic_stats": newest(decode_topic(replayed, "traffic_stats"), newest_updates_first(), window_updates_kept),
    }

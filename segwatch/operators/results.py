"""Decoding of the result topics and the dashboard's figures over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segwatch.config import COMPLIANCE_TARGET_PCT, DEFAULT_SEGMENT
from segwatch.functions.speed import compliance_pct, mean_of_tenths, tenths
from segwatch.operators.decode import distinct_messages, json_object
from segwatch.schemas import VEHICLE, VIOLATION, WINDOW_COUNT

RESULT_TOPICS = {"all_vehicles": VEHICLE, "violations": VIOLATION, "traffic_stats": WINDOW_COUNT}

def newest_pairs_first() -> list:
    """Exit time, entry time, plate (nulls last), then message position, descending."""
    return [
        F.col("ts_ms_b").desc_nulls_last(),
        F.col("ts_ms_a").desc_nulls_last(),
        F.col("plate").desc_nulls_last(),
        F.col("partition").desc(),
        F.col("offset").desc(),
    ]


def oldest_pairs_first() -> list:
    return [F.col("ts_ms_b").asc(), F.col("ts_ms_a").asc(), F.col("plate").asc()]


def newest_updates_first() -> list:
    """Window start, then count (nulls last), then message position, descending."""
    return [
        F.col("window_start").desc_nulls_last(),
        F.col("vehicles_at_a").desc_nulls_last(),
        F.col("partition").desc(),
        F.col("offset").desc(),
    ]


def replay(messages: DataFrame, topics=tuple(RESULT_TOPICS)) -> DataFrame:
    """Distinct result messages tagged by topic: topic, partition, offset, received_at, value (text)."""
    msgs = messages.where(F.col("topic").isin(*topics)).select("topic", "partition", "offset", "timestamp", "value")
    return distinct_messages(msgs).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )


def result_members(text: Column, schema: T.StructType) -> Column:
    """The members of a result message as a struct; null when the text is not a
    JSON object. A member of another JSON type than its field is null."""
    typed = T.StructType([T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType) for f in schema.fields])

    def member(d: Column, f: T.StructField) -> Column:
        if f.dataType != T.StringType():
            return d[f.name]
        return F.when(F.schema_of_variant(d[f.name]) == "STRING", d[f.name].cast("string"))

    return F.get(F.transform(F.array(json_object(text, typed)), lambda d: F.when(d.isNotNull(), F.struct(*(member(d, f).alias(f.name) for f in schema.fields)))), F.lit(0))


def decode_topic(replayed: DataFrame, topic: str, schema: T.StructType | None = None) -> DataFrame:
    """Typed rows of one topic: partition, offset, received_at, then the payload
    fields. Values that are not JSON objects give no row; missing or mistyped
    members give null."""
    schema = schema or RESULT_TOPICS[topic]
    # A generated column, so that the filter on it doesn't parse every value twice.
    d = F.explode(F.array(result_members(F.col("value"), schema))).alias("d")
    return (
        replayed.where(F.col("topic") == topic)
        .select("partition", "offset", "received_at", d)
        .where(F.col("d").isNotNull())
        .select("partition", "offset", "received_at", *[F.col(f"d.{f.name}").alias(f.name) for f in schema.fields])
    )


def route(replayed: DataFrame) -> dict[str, DataFrame]:
    """The three typed tables of a replay, by topic."""
    return {t: decode_topic(replayed, t) for t in RESULT_TOPICS}


def dashboard_figures(pairs: DataFrame) -> DataFrame:
    """One row: pairs, violations, compliance_pct, mean_speed_kmh, max_speed_kmh.

    Compliance divides by max(pairs, 1) (100.0 when empty). Mean and maximum
    cover speeds that are present and non-zero (0.0 when none). All rounding
    is half up on the exact decimal value, independent of row order."""
    return summarize_pairs(pairs.groupBy()).select(*FIGURE_COLUMNS)


FIGURE_COLUMNS = ["pairs", "violations", "compliance_pct", "mean_speed_kmh", "max_speed_kmh"]


def summarize_pairs(grouped) -> DataFrame:
    """pairs, violations, compliance_pct, mean_speed_kmh, max_speed_kmh and fines_eur per group."""
    moving = F.col("avg_speed_kmh").isNotNull() & (F.col("avg_speed_kmh") != 0)
    agg = grouped.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.coalesce(F.col("violation"), F.lit(False))).alias("violations"),
        F.sum(F.when(moving, tenths(F.col("avg_speed_kmh")))).alias("_tenths"),
        F.count_if(moving).alias("_moving"),
        F.max(F.when(moving, F.col("avg_speed_kmh"))).alias("_max"),
        F.sum("fine_eur").cast("long").alias("_fines"),
    )
    return (
        agg.withColumn("compliance_pct", compliance_pct(F.col("pairs"), F.col("violations")))
        .withColumn("mean_speed_kmh", mean_of_tenths(F.col("_tenths"), F.col("_moving")))
        .withColumn("max_speed_kmh", F.coalesce(F.col("_max"), F.lit(0.0)))
        .withColumn("fines_eur", F.coalesce(F.col("_fines"), F.lit(0).cast("long")))
        .drop("_tenths", "_moving", "_max", "_fines")
    )


def alert_flags(figures: DataFrame, limit_kmh: float = DEFAULT_SEGMENT.limit_kmh) -> DataFrame:
    """The dashboard's four alerts from its figures row."""
    return figures.select(
        (F.col("violations") > 0).alias("any_violation"),
        (F.col("compliance_pct") >= COMPLIANCE_TARGET_PCT).alias("compliance_ok"),
        (F.col("mean_speed_kmh") > limit_kmh).alias("mean_over_limit"),
        (F.col("max_speed_kmh") > limit_kmh).alias("max_over_limit"),
    )


def one_decimal_text(x: Column) -> Column:
    """A number with exactly one decimal, half up, no grouping or exponent; one
    beyond 37 digits keeps the text of a double."""
    return F.coalesce(x.try_cast("decimal(38,1)").cast("string"), x.cast("string"))


def merge_window_updates(updates: DataFrame) -> DataFrame:
    """Final count per window from a changelog: the largest count (updates only
    grow and are never summed), the largest end, and the number of updates."""
    return (
        updates.where(F.col("window_start").isNotNull())
        .groupBy("window_start")
        .agg(
            F.max("window_end").alias("window_end"),
            F.max("vehicles_at_a").alias("vehicles_at_a"),
            F.count(F.lit(1)).alias("updates"),
        )
    )

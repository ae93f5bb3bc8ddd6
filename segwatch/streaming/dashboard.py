"""The live dashboard feed: lists of the newest results and the figures over them, refreshed after every batch.

What is kept between batches is small and bounded: the newest rows of each
result topic, and when the last pair came. Each batch merges its messages into
that (the first of the union, ties broken by message position, so the outcome
does not depend on how messages were split into batches) and publishes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segwatch.config import LISTED_ROWS, RETAINED_PAIRS, RETAINED_VIOLATIONS, RETAINED_WINDOW_UPDATES
from segwatch.operators.decode import is_json_object
from segwatch.operators.results import FIGURE_COLUMNS, RESULT_TOPICS, dashboard_figures, decode_topic
from segwatch.schemas import VEHICLE, WINDOW_COUNT
from segwatch.streaming.sinks import started, with_trigger
from segwatch.streaming.versions import Versions

PAIRS = "all_vehicles"
KEPT_COLUMNS = ["topic", "partition", "offset", "received_at", *(f.name for f in VEHICLE.fields), *(f.name for f in WINDOW_COUNT.fields)]
SHOWN_COLUMNS = ["topic", "position", *(c for c in KEPT_COLUMNS if c not in ("topic", "received_at", "ts_ms_a", "ts_ms_b"))]


def newest_first() -> list[F.Column]:
    """For pairs and violations by exit time, entry time and plate, for window updates by
    window and count; then by message position. A topic's rows are null in the other's columns."""
    values = ["ts_ms_b", "ts_ms_a", "plate", "window_start", "vehicles_at_a", "partition", "offset"]
    return [F.col(c).desc_nulls_last() for c in values]


class DashboardFeed:
    """foreachBatch body keeping the dashboard's lists and figures current.

    A version holds the rows of all lists, and one row without a topic that says
    when the last pair was received. A query with a new checkpoint starts anew.
    """

    def __init__(self, spark: SparkSession, folder: str, retain: int = RETAINED_PAIRS):
        self.versions = Versions(spark, folder)
        self.retained = {PAIRS: retain, "violations": RETAINED_VIOLATIONS, "traffic_stats": RETAINED_WINDOW_UPDATES}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            received = batch.select("topic", "partition", "offset", F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("value"))
            topics = [decode_topic(received, topic).withColumn("topic", F.lit(topic)) for topic in RESULT_TOPICS]
            rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), topics).select(KEPT_COLUMNS)
            before = self.versions.before(batch_id)
            rows = rows if before is None else rows.unionByName(before)
            # A message that was delivered again has the position of its first delivery.
            lists = [
                rows.where(F.col("topic") == topic).dropDuplicates(["partition", "offset"]).orderBy(*newest_first()).limit(n)
                for topic, n in self.retained.items()
            ]
            last = rows.where((F.col("topic") == PAIRS) | F.col("topic").isNull()).agg(F.max("received_at").alias("received_at"))
            self.versions.publish(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*lists, last]), batch_id)
        finally:
            batch.unpersist()


def start_dashboard_feed(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    retain: int = RETAINED_PAIRS,
    trigger: str | None = "2 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Refresh the dashboard's lists and figures as result messages arrive."""
    writer = (
        messages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(DashboardFeed(messages.sparkSession, folder, retain))
        .queryName("dashboard_feed")
    )
    return started(messages.sparkSession, with_trigger(writer, trigger, available_now), checkpoint)


def latest_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The figures after the newest batch: pairs, violations, compliance_pct,
    mean_speed_kmh, max_speed_kmh, last_pair_at, status."""
    kept = Versions(spark, folder).newest()
    last = kept.where("topic IS NULL").select(F.col("received_at").alias("last_pair_at"), F.when(F.col("received_at").isNull(), "WAITING").otherwise("LIVE").alias("status"))
    figures = dashboard_figures(kept.where(F.col("topic") == PAIRS))
    return figures.withColumn("_one", F.lit(1)).join(last.withColumn("_one", F.lit(1)), "_one").select(*FIGURE_COLUMNS, "last_pair_at", "status")


def latest_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The newest rows of each result topic after the newest batch, with their ``position`` in the list from 1."""
    kept = Versions(spark, folder).newest().where("topic IS NOT NULL")
    return kept.withColumn("position", F.row_number().over(Window.partitionBy("topic").orderBy(*newest_first()))).select(SHOWN_COLUMNS)


def newest_rows(spark: SparkSession, folder: str, topic: str, n: int = LISTED_ROWS) -> DataFrame:
    """The first ``n`` rows of one list, while the stream runs or after it."""
    return latest_lists(spark, folder).where((F.col("topic") == topic) & (F.col("position") <= n)).orderBy("position")


def start_running_totals(
    messages: DataFrame, folder: str, checkpoint: str, trigger: str | None = "2 seconds", available_now: bool = False
) -> StreamingQuery:
    """Messages received per result topic whose value is a JSON object,
    uncapped, kept current in complete mode (state: one count per topic)."""
    totals = (
        messages.where(is_json_object(F.col("value").cast("string")))
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(Versions(messages.sparkSession, folder).publish)
        .queryName("running_totals")
    )
    return started(messages.sparkSession, with_trigger(writer, trigger, available_now), checkpoint)


def latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals after the newest batch: topic, messages."""
    return Versions(spark, folder).newest().select("topic", "messages")

"""Jobs on the sensors' clocks: an error of a second makes a fine contestable."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwatch.config import DEFAULT_SEGMENT, Segment
from segwatch.functions.time import MS_PER_HOUR, to_millis
from segwatch.plans.detections import detection_table, paired_sensor_detections

#: Levels of lag are multiples of this.
STEP_MS = 100
#: What an hour's distance from its level costs at most, and what a change of level costs.
MOST_MS, CHANGE_MS = 1_000, 10_000


def lag_levels(medians: np.ndarray) -> np.ndarray:
    """A level for each median, in order, so that the total cost is least.

    An hour costs its distance from the level, up to MOST_MS, and each change of
    level costs CHANGE_MS. Among equal costs, the smaller level at the first
    differing hour wins. Costs are added up from the end; then the levels follow from the start.
    """
    near = np.arange(-MOST_MS // STEP_MS, MOST_MS // STEP_MS + 1)
    levels = np.unique(np.floor_divide(np.unique(medians), STEP_MS)[:, None] + near) * STEP_MS
    ahead = np.zeros((len(medians) + 1, len(levels)), np.int64)
    for i in reversed(range(len(medians))):
        onward = np.minimum(ahead[i + 1], ahead[i + 1].min() + CHANGE_MS) if i + 1 < len(medians) else 0
        ahead[i] = np.minimum(np.abs(levels - medians[i]), MOST_MS) + onward
    found = [int(ahead[0].argmin())]
    for i in range(1, len(medians)):
        cost = ahead[i] + CHANGE_MS
        cost[found[-1]] -= CHANGE_MS
        found.append(int(cost.argmin()))
    return levels[found]


def level_runs(hours: DataFrame) -> DataFrame:
    """Unbroken runs of one level per sensor, from hourly medians (radar_id, hour_ms, lag_ms)."""

    def levelled(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("hour_ms")
        return own.assign(level_ms=lag_levels(own["lag_ms"].to_numpy(np.int64)))[["radar_id", "hour_ms", "level_ms"]]

    # One row for each hour of a sensor's life: few, however many detections there are.
    levels = hours.groupBy("radar_id").applyInPandas(levelled, "radar_id string, hour_ms long, level_ms long")
    by_hour = Window.partitionBy("radar_id").orderBy("hour_ms")
    changed = F.coalesce((F.lag("level_ms").over(by_hour) != F.col("level_ms")).cast("int"), F.lit(0))
    numbered = levels.withColumn("_changed", changed).withColumn("_run", F.sum("_changed").over(by_hour))
    runs = numbered.groupBy("radar_id", "_run").agg(
        F.min("hour_ms").alias("first"), F.max("hour_ms").alias("last"), F.count(F.lit(1)).alias("hours"), F.first("level_ms").alias("level_ms")
    )
    before = F.lag("level_ms").over(Window.partitionBy("radar_id").orderBy("_run"))
    return runs.select(
        "radar_id", F.timestamp_millis("first").alias("from_hour"), F.timestamp_millis("last").alias("to_hour"), "hours", "level_ms", (F.col("level_ms") - before).alias("jump_ms")
    )


def sensor_clock_jumps(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """When a sensor's clock jumped: runs of hours in which its messages had one usual lag, and by how much that changed.

    A clock that was set forward gives a negative jump. Columns: radar_id, from_hour, to_hour, hours, level_ms, jump_ms.
    """
    dets = paired_sensor_detections(detection_table(spark, base_dir), segment)
    sent = to_millis("timestamp")
    hour = (F.floor(sent / MS_PER_HOUR) * MS_PER_HOUR).cast("long").alias("hour_ms")
    lags = dets.select("radar_id", hour, (sent - F.col("ts_ms")).alias("lag"))
    return level_runs(lags.groupBy("radar_id", "hour_ms").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("long").alias("lag_ms")))

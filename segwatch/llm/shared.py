"""The documents table, the shared folder for intermediate results, and gapless numbering."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Pieces into which a group is cut for numbering; a piece is sorted in one task.
NUMBERING_PIECES = 64

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor
    reaches. A session on a single machine without one gets a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="segwatch-shared-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def settled(rows: DataFrame) -> DataFrame:
    """The same rows, computed once and stored in the shared folder, so that
    later steps agree on them even when executors are lost in between."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Like ``settled``, as a Parquet table with Zstandard compression: for wide rows."""
    path = f"{shared_folder(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """What is written inside this block hands rows to Python in batches of about
    ``size``. Spark and the worker each hold a whole batch, which by default has 10,000 texts."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def numbered(rows: DataFrame, group: list[str], order: list[str | Column], name: str, pieces: int = NUMBERING_PIECES) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each group.

    A group is cut into ``pieces`` by a hash of the order columns; each piece is
    numbered by itself and starts where the pieces before it end, so no task
    sorts a whole group. Rows equal in all order columns may swap their numbers.
    ``rows`` is read twice and must give the same rows each time.
    """
    cut = rows.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(pieces)).cast("int"))
    sizes = cut.groupBy(*group, "_piece").agg(F.count(F.lit(1)).alias("_held"))
    before = F.sum("_held").over(Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(*group, "_piece", F.coalesce(before, F.lit(0)).alias("_start"))
    own = cut.withColumn("_own", F.row_number().over(Window.partitionBy(*group, "_piece").orderBy(*order)) - 1)
    return own.join(starts, [*group, "_piece"]).withColumn(name, F.col("_start") + F.col("_own")).drop("_piece", "_own", "_start")


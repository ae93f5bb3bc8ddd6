"""Exact copies of texts, apart from the case of A to Z.

A text that a large share of all rows repeat would land in one task. A
Misra-Gries summary finds such texts first; their few winners are counted
exactly, broadcast, and decide on their copies where these lie. All other texts
have few copies each and are grouped by an ordinary shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwatch.llm.shared import documents, settled

#: Texts with at least this share of all rows are frequent; there are at most 1 / FREQUENT of them.
FREQUENT = 0.001


def digest(text: str = "text") -> Column:
    """SHA-256 of the text in lower case (A to Z only), as lowercase hex; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)


def frequent(digests: DataFrame, order: str) -> DataFrame:
    """The frequent digests with the row that stays (largest ``order``) and their exact number of rows."""
    found = digests.stat.freqItems(["digest"], FREQUENT).select(F.explode("digest_freqItems").alias("digest"))
    counted = digests.join(F.broadcast(found), "digest").groupBy("digest")
    return counted.agg(F.max(order).alias("winner"), F.count(F.lit(1)).alias("group_size"))


def grouped(digests: DataFrame, order: str) -> DataFrame:
    """Add to each row with a ``digest`` the ``winner`` (largest ``order``) and the ``group_size`` of its digest."""
    winners = F.broadcast(settled(frequent(digests, order)))  # 1 / FREQUENT rows at most
    same = Window.partitionBy("digest")
    rest = digests.join(winners, "digest", "left_anti")
    rest = rest.withColumns({"winner": F.max(order).over(same), "group_size": F.count(F.lit(1)).over(same)})
    return digests.join(winners, "digest").unionByName(rest)


def distinct_texts(texts: DataFrame, key: str) -> DataFrame:
    """One row of each group of equal texts, unchanged: that with the largest ``key``.

    Copies of frequent texts go before the shuffle. Rows that are equal in text and key count as copies, too.
    """
    digests = settled(texts.select(F.col(key).alias("key"), digest().alias("digest")))
    winners = F.broadcast(settled(frequent(digests, "key")).drop("group_size"))
    rows = texts.select(F.struct("*").alias("row"), F.col(key).alias("key"), digest().alias("digest")).join(winners, "digest", "left")
    rows = rows.where(F.col("winner").isNull() | F.col("key").eqNullSafe(F.col("winner")))
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.desc_nulls_last("key")))
    return rows.withColumn("place", first).where("place = 1").select("row.*")


def group_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy of its text that stays.

    One row per row of ``documents``: doc_id, keep_id (the largest doc_id of the
    same text), group_size, kept and the digest. Null and empty texts are
    equal. Of rows that repeat the doc_id as well, one is kept. Other columns are ignored.
    """
    rows = documents(spark, tables).select("doc_id", digest().alias("digest"), F.monotonically_increasing_id().alias("row"))
    rows = settled(rows.select("digest", F.struct("doc_id", "row").alias("row")))
    return grouped(rows, "row").select(
        "row.doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("winner")).alias("kept"), F.col("digest").alias("text_sha256")
    )

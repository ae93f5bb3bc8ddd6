"""The prefix trie of conversations: what conversations that begin alike share.

Two conversations meet in a node when their turns are equal up to there. A turn
is known by a digest of its place, role and text, and a beginning by the sum of
its turns' digests, which is found in parallel for conversations of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwatch.llm.shared import settled
from segwatch.llm.trees import subtree_sums

#: Turns of a conversation that are added up in one task.
PIECE = 1024
#: Conversation ids in one part of a list of members.
IDS = 1 << 16

#: A beginning: the number of turns, and two sums of 64-bit digests.
NODE = ["depth", "first", "second"]


def turn_digest(role: str, text: str) -> F.Column:
    """A digest of a turn: different ones for any two that differ in role or text."""
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))


def beginnings(turns: DataFrame) -> DataFrame:
    """The node that each turn (conv_id, depth from 1, digest, size) leads to, with the node before it (``up_first``, ``up_second``) and ``last``."""
    piece = F.floor(F.col("depth") / PIECE)
    marks = {"first": F.xxhash64("depth", "digest"), "second": F.xxhash64("digest", F.lit("second"), "depth")}
    rows = turns.select("conv_id", "depth", "size", piece.alias("piece"), *(x.cast("decimal(20,0)").alias(name) for name, x in marks.items()))
    sums = rows.groupBy("conv_id", "piece").agg(F.sum("first").alias("_first"), F.sum("second").alias("_second"), F.max("depth").alias("_end"))
    all_pieces = Window.partitionBy("conv_id")
    earlier = all_pieces.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = {name: F.coalesce(F.sum(name).over(earlier), F.lit(0)) for name in ("_first", "_second")}
    starts = sums.select("conv_id", "piece", *(x.alias(name) for name, x in before.items()), F.max("_end").over(all_pieces).alias("_end"))
    inside = Window.partitionBy("conv_id", "piece").orderBy("depth")
    own = rows.withColumns({f"own_{name}": F.sum(name).over(inside) for name in marks})
    found = own.join(starts, ["conv_id", "piece"])
    nodes = {name: (F.col(f"_{name}") + F.col(f"own_{name}")).cast("decimal(38,0)") for name in marks}
    ups = {f"up_{name}": (x - F.col(name)).cast("decimal(38,0)") for name, x in nodes.items()}
    return found.select("conv_id", "depth", "size", (F.col("depth") == F.col("_end")).alias("last"), *(x.alias(name) for name, x in (ups | nodes).items()))


def member_lists(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end in each node, separated by commas.

    Parts of a list are written side by side and hashed one after the other, so no list is held whole.
    """
    part = F.floor(F.col("conv_id") / IDS).alias("part")
    text = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    parts = ends.groupBy(*NODE, part).agg(text.alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                own = [row[name] for name in NODE]
                if own != node:
                    found += [(*node, digest.hexdigest())] if node else []
                    node, digest = own, sha256(row["ids"].encode())
                else:
                    digest.update(b"," + row["ids"].encode())
            yield rows_of(found)
        yield rows_of([(*node, digest.hexdigest())] if node else [])

    kinds = [pa.int64(), pa.decimal128(38, 0), pa.decimal128(38, 0), pa.string()]

    def rows_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([row[k] for row in found], kind) for k, kind in enumerate(kinds)], [*NODE, "ends_sha256"])

    ordered = parts.repartition(*NODE).sortWithinPartitions(*NODE, "part")
    return ordered.mapInArrow(hashed, "depth long, first decimal(38,0), second decimal(38,0), ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes of the trie, and what each subtree would save if shared turns were processed once.

    ``turns`` has conv_id, depth (1, 2, ... without gaps), digest (see
    ``turn_digest``) and size (of the text, in bytes); ``conversations`` has every conv_id, also
    those without turns, which belong to the root alone. One row per node:
    conv_id (the smallest member), depth, parent_conv_id (null for the root),
    n_convs (members), n_children, n_leaves, saved_tokens (over the subtree: all
    members but one, times the size of the last turn) and ends_sha256 (of the
    members that end there). Without conversations there is no node.
    """
    steps = settled(beginnings(turns))
    zero = F.lit(0).cast("decimal(38,0)")
    root = conversations.select("conv_id").distinct().join(turns.select("conv_id").distinct().withColumn("last", F.lit(False)), "conv_id", "left")
    root = root.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), F.coalesce("last", F.lit(True)).alias("last"))
    root = root.select("*", *(F.lit(None).cast("decimal(38,0)").alias(f"up_{name}") for name in NODE[1:]), *(zero.alias(name) for name in NODE[1:]))
    members = steps.unionByName(root)
    grouped = members.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *(F.max(c).alias(c) for c in ("size", "up_first", "up_second")))
    named = settled(grouped.withColumn("id", F.monotonically_increasing_id()))

    above = named.select((F.col("depth") + 1).alias("depth"), F.col("first").alias("up_first"), F.col("second").alias("up_second"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = named.join(above, ["depth", "up_first", "up_second"], "left")
    children = linked.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = linked.join(children, "id", "left").join(member_lists(members.where("last")), NODE, "left")
    nodes = settled(
        nodes.select(
            "id", "parent", "depth", F.col("conv_id").alias("line"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
    found = subtree_sums(nodes, ["n_leaves", "saved_tokens"])
    return found.select(F.col("line").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")

"""A manifest of a dataset as a tree of digests, and proofs that a row belongs to it.

Each group of rows is a tree: leaves are digests of rows, and every three
consecutive nodes have a parent that is the digest of theirs. The roots of the
groups are the leaves of one more tree. Trees are stored as records, from a
digest to those of its children, in blocks of a few levels. A proof is found from
the top: the digits of a row's rank say which child to follow, and the other
children are collected; read backwards, they lead from the row to the root.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segwatch.llm.ordered import ranked, same
from segwatch.llm.shared import settled, stored

#: Children of a node.
WIDTH = 3
#: Levels of a tree in one block of records, which one task reads at once: 2,187 leaves.
LEVELS = 7

#: The way from the top to a node: for each level, its place among its siblings, and their digests.
WAY = "array<struct<place int, others array<string>>>"


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 (hex) of the values in a row: each is written with its length in bytes before it, null as ``-``."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*(written(F.col(c) if isinstance(c, str) else c) for c in columns)), 256)


def digest_of(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def height(size: int, levels: int) -> int:
    """Levels above the nodes of a block, if the tree has ``size`` nodes beside and in it."""
    up = 0
    while up < levels and WIDTH**up < size:
        up += 1
    return up


def block_records(nodes: DataFrame, levels: int) -> DataFrame:
    """The records of all blocks over ``nodes`` (tree, rank, size, digest): tree, block, size, digest, children, top.

    ``top`` marks the root of a block. A tree of one node has a record without children.
    """

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        level, size = table["digest"].to_pylist(), table["size"][0].as_py()
        digests, children = level[:1], [[]]
        for _ in range(height(size, levels)):
            runs = [level[i : i + WIDTH] for i in range(0, len(level), WIDTH)]
            level = [digest_of(run) for run in runs]
            digests, children = digests + level, children + runs
        if len(digests) > 1:
            digests, children = digests[1:], children[1:]
        same_for_all = [pa.repeat(table[name][0], len(digests)) for name in ("tree", "block", "size")]
        top = pa.array([i == len(digests) - 1 for i in range(len(digests))])
        return pa.table([*same_for_all, pa.array(digests), pa.array(children, pa.list_(pa.string())), top], ["tree", "block", "size", "digest", "children", "top"])

    rows = nodes.select("tree", "rank", "size", "digest", in_block("rank", levels))
    return rows.groupBy("tree", "block").applyInArrow(build, "tree long, block long, size long, digest string, children array<string>, top boolean")


def in_block(rank: str, levels: int) -> Column:
    return F.floor(F.col(rank) / WIDTH**levels).cast("long").alias("block")


class DigestTrees:
    """Trees over ``leaves`` (tree, rank, size, digest), where rank counts from 0 to size - 1 in each tree.

    ``tiers`` holds the records, lowest blocks first; the roots of one tier's
    blocks are the nodes of the next. ``roots`` has each tree's root and the tier it is in.
    """

    def __init__(self, leaves: DataFrame, levels: int = LEVELS):
        self.levels, block = levels, WIDTH**levels
        self.nodes, self.tiers, self.roots = [], [], None
        nodes, largest = leaves.select("tree", "rank", "size", "digest"), leaves.agg(F.max("size")).first()[0] or 0
        while True:
            self.nodes.append(nodes)
            self.tiers.append(stored(block_records(nodes, levels), "digest-records"))
            tops = self.tiers[-1].where("top").select("tree", F.col("block").alias("rank"), "size", "digest")
            whole = tops.where(F.col("size") <= block).select("tree", F.lit(len(self.tiers) - 1).alias("tier"), "digest")
            self.roots = whole if self.roots is None else self.roots.unionByName(whole)
            if largest <= block:
                return
            largest = -(-largest // block)
            nodes = tops.where(F.col("size") > block).withColumn("size", F.ceil(F.col("size") / block).cast("long"))

    def ways(self, members: DataFrame, tops: DataFrame, answer: Callable[[dict, list], dict], schema: str) -> DataFrame:
        """Rows of ``schema``: what ``answer(row, way)`` tells of each leaf in ``members`` (tree, rank, size, and any other columns).

        ``tops`` (tree, way) has the way to each root: empty, or the one in a tree of roots.
        """
        tops = self.roots.join(tops, "tree").select("tree", "tier", "way")
        above = None
        for tier in reversed(range(len(self.tiers))):
            given = tops.where(F.col("tier") == tier).select("tree", F.lit(0).cast("long").alias("block"), "way")
            given = given if above is None else given.unionByName(above)
            if tier:
                above = self.descended(self.nodes[tier], tier, given, way_to_block, f"tree long, block long, way {WAY}")
        return self.descended(members, 0, given, answer, schema)

    def descended(self, members: DataFrame, tier: int, given: DataFrame, answer: Callable[[dict, list], dict], schema: str) -> DataFrame:
        """Follow each member's rank through its block, from the block's root, to which ``given`` has the way."""
        levels, kinds = self.levels, to_arrow_schema(StructType.fromDDL(schema))

        def descend(asked: pa.Table, known: pa.Table) -> pa.Table:
            records = known.to_pylist()
            children = {record["digest"]: record["children"] for record in records}
            root = next(record["digest"] for record in records if record["top"])
            above = next([(step["place"], step["others"]) for step in record["way"]] for record in records if record["way"] is not None)
            found = []
            for row in asked.to_pylist():
                node, way = root, list(above)
                for level in reversed(range(height(row["size"], levels))):
                    place = row["rank"] // WIDTH**level % WIDTH
                    run = children[node]
                    node = run[place]
                    way.append((place, run[:place] + run[place + 1 :]))
                found.append(answer(row, way))
            return pa.Table.from_pylist(found, kinds)

        asked = members.withColumn("block", in_block("rank", levels))
        known = self.tiers[tier].select("tree", "block", "digest", "children", "top").unionByName(given, allowMissingColumns=True)
        return asked.groupBy("tree", "block").cogroup(known.groupBy("tree", "block")).applyInArrow(descend, schema)


def way_to_block(row: dict, way: list) -> dict:
    return {"tree": row["tree"], "block": row["rank"], "way": [{"place": place, "others": others} for place, others in way]}


def folded(digest: str, way: list) -> str:
    """The root that a node leads to, together with the siblings on its way."""
    for place, others in reversed(way):
        digest = digest_of([*others[:place], digest, *others[place:]])
    return digest


def proofs(rows: DataFrame, key: str, group: str, leaf: str, found: str, levels: int = LEVELS) -> DataFrame:
    """Prove for each row that it is in the manifest of ``rows``, given the digest ``found`` for it now.

    ``leaf`` is the row's digest when the manifest was made. Leaves ascend by
    ``key`` within their ``group``, and groups by their name; nulls come first,
    and rows with the same key are ordered by digest. Returns key, leaf,
    subroot (of the group), root, proof_sha256 (of all siblings on the way up),
    folded_root (where ``found`` leads to) and verified. Each row gives one
    row; an empty table gives none.
    """
    rows = settled(rows.select(F.col(key).alias("key"), F.col(group).alias("group"), F.col(leaf).alias("digest"), F.col(found).alias("found")))
    groups = settled(ranked(rows.select("group").distinct(), [], ["group"], "tree", "trees"))
    placed = rows.join(groups, same(rows, groups, ["group"])).select("key", "digest", "found", F.col("tree").cast("long").alias("tree"))
    placed = settled(ranked(placed, ["tree"], ["key", "digest"], "rank", "size"))

    trees = DigestTrees(placed, levels)
    subroots = trees.roots.join(groups, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.col("trees").alias("size"), "digest")
    above = DigestTrees(subroots, levels)
    start = rows.sparkSession.createDataFrame([(0, [])], f"tree long, way {WAY}")
    ways = above.ways(subroots, start, lambda row, way: way_to_block(row, way) | {"tree": row["rank"]}, f"tree long, way {WAY}")
    top = above.roots.first()  # one row, or none for an empty table
    root = top["digest"] if top else None

    def answer(row: dict, way: list) -> dict:
        cut = len(way) - height(row["size"], len(way))
        subroot = folded(row["digest"], way[cut:])
        now = folded(subroot if row["found"] == row["digest"] else folded(row["found"], way[cut:]), way[:cut])
        siblings = [digest for _, others in reversed(way) for digest in others]
        return {"key": row["key"], "leaf": row["digest"], "subroot": subroot, "root": root, "proof_sha256": digest_of(siblings), "folded_root": now, "verified": now == root}

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return trees.ways(placed, ways, answer, schema).withColumnRenamed("key", key)

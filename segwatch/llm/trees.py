"""Sums over all subtrees of a tree of any size and depth, by parallel tree contraction.

The tree shrinks in rounds. Raking removes all leaves and adds their sums to
their parents. Compressing lets nodes take over their only child, so that a long
chain without branches shrinks, too. What a removed node is still owed follows
from the node that took it over; so the rounds are undone in reverse order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwatch.llm.shared import stored

#: Nodes of a chain that are joined into a run by one task.
RUN = 1024


def kept(rows: DataFrame) -> DataFrame:
    """The same rows from a table. Checkpoints would keep what the planner knows about their columns, which grows with every round."""
    return stored(rows, "tree")


def with_runs(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """Add ``run``, the id of the lowest node of each run, and replace ``sums`` by those from the node to the run's end.

    A run consists of nodes on one line, each the only child of the one before it.
    """
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("_children"))
    line = Window.partitionBy("line", F.floor(F.col("depth") / RUN)).orderBy("depth")
    follows = (F.lag("id").over(line) == F.col("parent")) & (F.lag("_children").over(line) == 1)
    found = nodes.join(children, "id", "left").withColumn("_first", F.when(follows, 0).otherwise(1))
    found = found.withColumn("_run", F.sum("_first").over(line))
    down = Window.partitionBy("line", F.floor(F.col("depth") / RUN), "_run").orderBy(F.desc("depth"))
    found = found.withColumns({"run": F.first("id").over(down), **{name: F.sum(name).over(down) for name in sums}})
    return found.drop("_children", "_first", "_run")


def coin(node: str, turn: int) -> Column:
    return F.xxhash64(node, F.lit(turn)) % 2 == 0


def subtree_sums(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """The columns of ``nodes`` with ``sums`` (whole numbers, not null) added up over each node's subtree, itself included.

    ``nodes`` has ``id``, ``parent`` (null for a root), ``depth``, and ``line``: any
    label under which nodes of different depth are likely to follow each other.
    Lines make long chains cheap; results don't depend on them. Any number of
    trees may be given; nodes must be settled, since they are read repeatedly.
    """
    runs = kept(with_runs(nodes, sums))
    # The highest node of a run has the sum of all of it, and the run's parent.
    tops = runs.groupBy("run").agg(F.min_by(F.struct("parent", *sums), "depth").alias("top"))
    live = kept(tops.select(F.col("run").alias("id"), "top.*"))
    done, taken_over, turn = [], [], 0
    while True:
        children = live.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("children"))
        marked = kept(live.join(children, "id", "left"))

        # Rake: leaves are complete; their parents get their sums.
        leaves = marked.where("children IS NULL")
        done.append(leaves.select("id", *sums))
        raked = leaves.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id"))
        raked = raked.agg(F.count(F.lit(1)).alias("_gone"), *(F.sum(name).alias(f"_{name}") for name in sums))
        rest = marked.where("children IS NOT NULL").join(raked, "id", "left")
        more = {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sums}
        rest = kept(rest.select("id", "parent", (F.col("children") - F.coalesce("_gone", F.lit(0))).alias("children"), *(x.alias(name) for name, x in more.items())))
        if rest.isEmpty():
            break

        # Compress: of a node and its only child, the coin decides whether the child is taken over.
        upper = rest.where((F.col("children") == 1) & ~coin("id", turn)).select(F.col("id").alias("parent"), *(F.col(name).alias(f"_{name}") for name in sums))
        merged = kept(rest.where(coin("id", turn)).join(upper, "parent").select("id", F.col("parent").alias("into"), *sums, *(f"_{name}" for name in sums)))
        taken_over.append(merged.select("id", "into", *(F.col(f"_{name}").alias(name) for name in sums)))
        gained = merged.select(F.col("into").alias("id"), *(F.col(name).alias(f"_{name}") for name in sums))
        moved = merged.select(F.col("id").alias("parent"), "into")
        live = rest.join(merged.select("id"), "id", "left_anti").join(gained, "id", "left").join(moved, "parent", "left")
        live = live.select("id", F.coalesce("into", "parent").alias("parent"), *(x.alias(name) for name, x in more.items()))
        turn += 1

    totals = done.pop()
    while taken_over:
        # A child has what its parent's subtree has, without what the parent had by itself.
        merged, known = taken_over.pop(), totals.withColumnsRenamed({"id": "into", **{name: f"_{name}" for name in sums}})
        below = merged.join(known, "into").select("id", *((F.col(f"_{name}") - F.col(name)).alias(name) for name in sums))
        totals = kept(totals.unionByName(below).unionByName(done.pop()))

    # Within a run, a node has its own part of the run and all that hangs below the run's end.
    ends = tops.select("run", *(F.col(f"top.{name}").alias(f"_{name}") for name in sums))
    whole = totals.withColumnRenamed("id", "run").join(ends, "run").select("run", *((F.col(name) - F.col(f"_{name}")).alias(f"_{name}") for name in sums))
    found = runs.join(whole, "run")
    return found.select(*(F.col(c) + F.col(f"_{c}") if c in sums else F.col(c) for c in nodes.columns)).toDF(*nodes.columns)

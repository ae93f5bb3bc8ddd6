"""Tree contraction, the conversation trie and manifests, against plain Python."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from segwatch.llm.conversations import prefix_trie, turn_digest
from segwatch.llm.manifest import proofs, row_digest
from segwatch.llm.ordered import ranked
from segwatch.llm.shared import settled
from segwatch.llm.trees import subtree_sums


def test_ranks_in_groups_with_nulls_and_ties(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice([None, "a", "b", "b", "b"]), rnd.choice([None, *range(40)])) for _ in range(500)]
    got = ranked(spark.createDataFrame(rows, "g string, x int"), ["g"], ["x"], "rank", "size").collect()
    by_group = defaultdict(list)
    for g, x in rows:
        by_group[g].append((x is not None, x or 0))
    want = [(g, x if known else None, k, len(held)) for g, held in by_group.items() for k, (known, x) in enumerate(sorted(held))]
    assert Counter(map(tuple, got)) == Counter(want)


SHAPES = {
    "chain": ([None, *range(1499)], True),
    "random": ([None, *(random.Random(2).randrange(max(0, k - 6), k) for k in range(1, 30))], False),
    "two trees and a single node": ([None, 0, 0, None, 3, 4, None], True),
}


@pytest.mark.parametrize("shape", SHAPES)
def test_subtree_sums(spark, shape):
    parents, on_lines = SHAPES[shape]
    depth, nodes = [], []
    for k, parent in enumerate(parents):
        depth.append(0 if parent is None else depth[parent] + 1)
        line = Counter(depth[:k])[depth[k]] if on_lines else k  # a line has at most one node of each depth
        nodes.append((k, parent, depth[k], line, k % 7, 1))
    total = [[k % 7, 1] for k in range(len(parents))]
    for k in reversed(range(len(parents))):
        if parents[k] is not None:
            total[parents[k]] = [x + y for x, y in zip(total[parents[k]], total[k])]
    rows = spark.createDataFrame(nodes, "id long, parent long, depth long, line long, a long, b long")
    got = subtree_sums(settled(rows), ["a", "b"])
    assert got.columns == rows.columns
    assert sorted(map(tuple, got.select("id", "a", "b").collect())) == [(k, *sums) for k, sums in enumerate(total)]


def trie_in_python(told):
    members = defaultdict(list)
    for conv, turns in sorted(told.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:d]] += not children[node]
    ends = {node: ",".join(str(c) for c in convs if len(told[c]) == len(node)) for node, convs in members.items()}
    return [
        (convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node], leaves[node], saved[node], sha256(ends[node].encode()).hexdigest())
        for node, convs in members.items()
    ]


def trie_of(spark, told):
    turns = [(conv, d + 1, role, text) for conv, turns in told.items() for d, (role, text) in enumerate(turns)]
    rows = spark.createDataFrame(turns, "conv_id long, depth long, role string, text string")
    rows = rows.select("conv_id", "depth", turn_digest("role", "text").alias("digest"), F.octet_length("text").cast("long").alias("size"))
    return prefix_trie(rows, spark.createDataFrame([(c,) for c in told], "conv_id long"))


def test_conversation_trie(spark, monkeypatch):
    monkeypatch.setattr("segwatch.llm.conversations.PIECE", 16)  # so that long conversations have several pieces
    monkeypatch.setattr("segwatch.llm.trees.RUN", 16)
    # Made-up chat turns: few different ones, so that many conversations begin alike.
    rnd = random.Random(3)
    turns = [("user", "hi"), ("user", "é😀"), ("userh", "i"), ("", ""), ("bot", "ok")]
    told = {rnd.randrange(10**7): [rnd.choice(turns) for _ in range(rnd.choice([0, 1, 2, 3, 6]))] for _ in range(40)}
    told |= {70_000 * k: [("user", "hi")] * 3 for k in range(9)}  # their list of ids has several parts
    told |= {5: [("user", "hi")] * 60, 6: [("user", "hi")] * 45}
    got = [tuple(-1 if x is None else x for x in row) for row in trie_of(spark, told).collect()]
    assert sorted(got) == sorted(trie_in_python(told))


def test_trie_without_conversations(spark):
    assert trie_of(spark, {}).count() == 0


def manifest_in_python(rows):
    """(key, leaf, subroot, root, proof, folded root) for rows (key, group, leaf, found)."""

    def digest(parts):
        return sha256("".join(parts).encode()).hexdigest()

    def tree(level):
        ways, at = [[] for _ in level], list(range(len(level)))
        while len(level) > 1:
            runs = [level[i : i + 3] for i in range(0, len(level), 3)]
            for k, way in enumerate(ways):
                run, place = runs[at[k] // 3], at[k] % 3
                way.append((place, run[:place] + run[place + 1 :]))
                at[k] //= 3
            level = [digest(run) for run in runs]
        return level[0], ways

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    inner = [tree([r[2] for r in groups[name]]) for name in names]
    root, outer = tree([subroot for subroot, _ in inner])
    found = []
    for name, (subroot, ways), upper in zip(names, inner, outer):
        for row, way in zip(groups[name], ways):
            node = row[3]
            for place, others in way + upper:
                node = digest(others[:place] + [node] + others[place:])
            found.append((row[0], row[2], subroot, root, digest(x for _, others in way + upper for x in others), node))
    return found


@pytest.mark.parametrize("n, levels", [(1, 7), (100, 7), (60, 2)])
def test_proofs(spark, n, levels):
    rnd = random.Random(n)
    groups = [None, "", "a", "b", "é", *"b" * 9]
    rows = [(rnd.choice([None, *range(80)]), rnd.choice(groups), f"{rnd.randrange(9)}") for _ in range(n)]
    rows = [(*row, rnd.choice([row[2], "changed"])) for row in rows]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, group string, leaf string, found string, tree string, rank int")
    got = proofs(table, "doc_id", "group", "leaf", "found", levels).collect()
    assert Counter(tuple(row)[:6] for row in got) == Counter(manifest_in_python(rows))
    assert all(row.verified == (row.folded_root == row.root) for row in got)


def test_proofs_of_nothing(spark):
    assert proofs(spark.createDataFrame([], "doc_id long, group string, leaf string, found string"), "doc_id", "group", "leaf", "found").count() == 0


def test_digest_tells_rows_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("é", "")], "x string, y string")
    got = [row[0] for row in rows.select(row_digest(["x", "y"])).collect()]
    assert got == [sha256(text.encode()).hexdigest() for text in ("1:a2:bc", "2:ab1:c", "-1:-", "1:--", "2:é0:")]

"""Score texts by a language model that predicts byte after byte (prediction by partial matching), and by word counts.

The model is a trie of all byte contexts of the training texts. It is never held
in one place: texts are dealt into blocks, each block asks for the contexts that
it needs, the trie answers in parts that share their last bytes, and every block
then scores its texts with its own small table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segwatch.llm.shared import documents, stored
from segwatch.llm.textbytes import LOWER, STEP, batches_of, mixed, words

#: Bytes of context; a node of the trie is a context with the byte that follows.
ORDER = 5
#: Text bytes in a block.
BLOCK_BYTES = 16 << 20

# Bytes that UTF-8 never uses stand for the start and the end of a text.
START, END = 0xFF, 0xFE
ALPHABET = 256
END_WORD = np.uint64(1)  # the key of the token behind the last word


def nodes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The trie node of every byte of every text and of its end, as numbers, with the n + 1 bounds of the texts."""
    n = len(bounds) - 1
    at = np.repeat(bounds[1:-1], ORDER + 1) if n > 1 else np.empty(0, np.int64)
    between = np.tile(np.array([END, *[START] * ORDER], np.uint8), n - 1)
    row = np.concatenate([np.full(ORDER, START, np.uint8), np.insert(LOWER[data], at, between), np.array([END], np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(row) - ORDER, np.uint64)
    for k in range(ORDER + 1):
        keys = keys << np.uint64(8) | row[k : len(row) - ORDER + k]
    starts = bounds[:-1] + np.arange(n) * (ORDER + 1)
    inside = np.ones(len(keys), bool)
    inside[(starts[1:, None] - 1 - np.arange(ORDER)).ravel()] = False  # contexts that reach over two texts
    return keys[inside], bounds + np.arange(n + 1)


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of every text's words and its end, with their n + 1 bounds."""
    starts, _, keys = words(LOWER[data], bounds)
    cuts = np.searchsorted(starts, bounds)
    return np.insert(keys, cuts[1:], END_WORD), cuts + np.arange(len(cuts))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the wanted keys; 0 for those that are missing. ``keys`` ascend."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class Level:
    """All contexts of one length: how often each byte followed them."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, shorter: Level | None):
        seen = counts > 0
        self.keys, self.counts = keys[seen], counts[seen]
        self.contexts, place = np.unique(self.keys >> np.uint64(8), return_inverse=True)
        self.total = np.bincount(place, self.counts, len(self.contexts))
        self.distinct = np.bincount(place, minlength=len(self.contexts))
        # What the bytes seen here make up of the next shorter context: they are excluded there.
        if shorter:
            self.excluded = np.bincount(place, found(shorter.keys, shorter.counts, self.keys & shorter.mask), len(self.contexts))
        self.mask = np.uint64(0)


def levels(keys: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> list[Level]:
    """The levels 0 to ORDER of the trie. ``short`` are the nodes with one byte of context in the whole corpus."""
    made: list[Level] = []
    for order in range(ORDER + 1):
        mask = np.uint64((1 << 8 * (order + 1)) - 1)
        source = short if order < 2 else (keys, counts)
        made.append(Level(*summed(source[0] & mask, source[1]), made[-1] if made else None))
        made[-1].mask = mask
    return made


def log_probability(trie: list[Level], keys: np.ndarray) -> np.ndarray:
    """log10 of the probability of each node's byte after its context.

    From the longest context down: a byte that followed it n times of T has
    (n - 1/2) / T; the d different bytes leave d / 2T for the escape to the next
    shorter context, where they are left out of all counts.
    """
    result = np.zeros(len(keys))
    pending = np.arange(len(keys))
    gone_total, gone_distinct = np.zeros(len(keys)), np.zeros(len(keys))
    for level in reversed(trie):
        node = keys[pending] & level.mask
        context = node >> np.uint64(8)
        total = found(level.contexts, level.total, context)
        distinct = found(level.contexts, level.distinct, context)
        known = total > 0
        count = found(level.keys, level.counts, node)
        left = np.maximum(total - gone_total[pending], 1e-9)
        new = distinct - gone_distinct[pending]
        hit = count > 0
        result[pending[hit]] += np.log10((count[hit] - 0.5) / left[hit])
        escape = ~hit & known & (new > 0)
        result[pending[escape]] += np.log10(0.5 * new[escape] / left[escape])
        if level is not trie[0]:
            gone_total[pending] = np.where(known, found(level.contexts, level.excluded, context), 0)
        gone_distinct[pending] = np.where(known, distinct, 0)
        pending = pending[~hit]
    result[pending] -= np.log10(np.maximum(ALPHABET - gone_distinct[pending], 1))
    return result


def short_nodes(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The nodes with one byte of context in all training texts, and their counts: 65,536 at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for _, data, bounds in batches_of(batches):
            total += np.bincount((nodes(data, bounds)[0] & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["node", "n"])

    rows = texts.where("NOT held_out").select("text").mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).orderBy("node").collect()
    return np.array([r.node for r in rows], np.uint64), np.array([r.n for r in rows], np.int64)


WORDS, NODES = 0, 1


def asked(texts: DataFrame, parts: int) -> DataFrame:
    """What each block needs to know: its distinct words and nodes with their counts in training texts, by part of the model."""

    def ask(table: pa.Table) -> pa.Table:
        rows = []
        held = {WORDS: [], NODES: []}
        for batch, data, bounds in batches_of(table.combine_chunks().to_batches()):
            learn = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            for kind, (keys, cuts) in ((WORDS, tokens(data, bounds)), (NODES, nodes(data, bounds))):
                held[kind].append(summed(keys, np.repeat(learn, np.diff(cuts)).astype(np.int64)))
        for kind, pairs in held.items():
            keys, counts = summed(*map(np.concatenate, zip(*pairs)))
            # Nodes with the same last two bytes of context meet, and so do all shorter contexts that they need.
            part = mixed((keys if kind == WORDS else keys >> np.uint64(8) & np.uint64(0xFFFF)) ^ STEP) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            for k in np.flatnonzero(np.diff(ends)).tolist():
                own = order[ends[k] : ends[k + 1]]
                rows.append((k, kind, keys[own].tobytes(), counts[own].astype(np.uint32).tobytes()))
        columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))]
        return pa.table([columns[0], pa.array([table["block"][0].as_py()] * len(rows), pa.int32()), *columns[1:]], ["part", "block", "kind", "keys", "counts"])

    return texts.groupBy("block").applyInArrow(ask, "part int, block int, kind int, keys binary, counts binary")


def answered(questions: DataFrame, short: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """For each block and part the values of its keys: the count of words, the log-probability of nodes.

    A row without a block tells how many different words and how many words in all the part has learned.
    """

    def answer(table: pa.Table) -> pa.Table:
        kind = table["kind"][0].as_py()
        keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]
        every, counts = summed(np.concatenate(keys), np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["counts"]]))
        values = counts if kind == WORDS else log_probability(levels(every, counts, short), every)
        replies = [values[np.searchsorted(every, k)].astype(np.float32 if kind == NODES else np.uint32).tobytes() for k in keys]
        n = len(keys)
        learned = [int((counts > 0).sum()), int(counts.sum())] if kind == WORDS else [0, 0]
        columns = {
            "block": pa.array([*table["block"].to_pylist(), None], pa.int32()),
            "kind": pa.array([kind] * (n + 1), pa.int32()),
            "keys": pa.array([*table["keys"].to_pylist(), None], pa.binary()),
            "values": pa.array([*replies, None], pa.binary()),
            "distinct": pa.array([0] * n + learned[:1], pa.int64()),
            "total": pa.array([0] * n + learned[1:], pa.int64()),
        }
        return pa.table(columns)

    return questions.groupBy("part", "kind").applyInArrow(answer, "block int, kind int, keys binary, values binary, distinct long, total long")


def scored(texts: DataFrame, key: str, held_out: Column) -> DataFrame:
    """Score every ``text`` by what the texts that aren't ``held_out`` teach.

    Per row: key, held_out, n_tokens (words and the end), n_known (those that
    training texts have), train_tokens, base_score (log10 probability by word
    counts) and score (by the byte model). Case of A to Z is ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = texts.select(F.col(key).alias("key"), text.alias("text"), held_out.alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)).cast("int"))
    answers = stored(answered(asked(rows, blocks), short_nodes(rows)), "text-model")
    learned = answers.agg(F.sum("distinct").alias("distinct"), F.sum("total").alias("total")).first()
    train_tokens = learned.total or 0
    every = np.log10(train_tokens + 0.5 * ((learned.distinct or 0) + 1))

    def score(texts: pa.Table, replies: pa.Table) -> pa.Table:
        known = {}
        for kind, dtype in ((WORDS, np.uint32), (NODES, np.float32)):
            own = replies.filter(pa.compute.equal(replies["kind"], kind))
            keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in own["keys"]])
            order = np.argsort(keys)
            known[kind] = keys[order], np.concatenate([np.frombuffer(x.as_buffer(), dtype) for x in own["values"]])[order]
        done = []
        for batch, data, bounds in batches_of(texts.combine_chunks().to_batches()):
            sums = {}
            for kind, (keys, cuts) in ((WORDS, tokens(data, bounds)), (NODES, nodes(data, bounds))):
                values = known[kind][1][np.searchsorted(known[kind][0], keys)]
                each = [np.log10(values + 0.5) - every, values > 0] if kind == WORDS else [values]
                sums[kind] = [np.diff(cuts), *(np.add.reduceat(x, cuts[:-1], dtype=np.float64) for x in each)]
            n_tokens, base, n_known = sums[WORDS]
            columns = [pa.array(n_tokens), pa.array(n_known.astype(np.int64)), pa.array(np.full(len(batch), train_tokens, np.int64)), pa.array(base), pa.array(sums[NODES][1])]
            done.append(pa.record_batch([batch.column("key"), batch.column("held_out"), *columns], names))
        return pa.Table.from_batches(done)

    names = ["key", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = f"key {rows.schema['key'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    replies = answers.where("block IS NOT NULL").select("block", "kind", "keys", "values")
    return rows.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, schema).withColumnRenamed("key", key)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents by models of those whose crc32(doc_id) leaves another remainder than 1 when divided by 5.

    One row per row of ``documents``. Null and empty texts are an end alone; a
    null doc_id counts as an empty one. Repeated rows teach and are scored each; other columns are ignored.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    return scored(documents(spark, tables), "doc_id", held_out)

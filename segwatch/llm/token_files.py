"""Token-id files: shards of ids under a Re-Pair grammar, readable from any position.

A file set is a Parquet table with one row for each shard:

* ``part``, ``number``: order of the shards; documents ascend by key over all of them
* ``keys``, ``counts``: each document's key and its number of ids
* ``first_rule``: symbols from here on are rules, smaller ones are ids
* ``rules``: two symbols for each rule, each an id or an earlier rule
* ``spans``: how many ids each rule stands for
* ``symbols``: what is left of the ids once the rules are applied

The last three are little-endian unsigned 32-bit numbers.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwatch.llm.shared import documents, shared_folder, small_batches
from segwatch.llm.textbytes import batches_of, ranges
from segwatch.llm.token_ids import ENCODED_BYTES, library_encoder, tokenizer_file

VOCABULARY = "word_bpe_49k.json"
END_ID = 2

#: A shard is closed once it holds so many ids; a document stays in one shard.
SHARD_IDS = 1 << 19
#: A rule replaces at least so many pairs; it costs three numbers itself.
LEAST_USES = 6

def compress(ids: np.ndarray, first_rule: int, least: int = LEAST_USES) -> tuple[np.ndarray, np.ndarray]:
    """The remaining symbols, and the rules (n rows of two symbols).

    Each round replaces every pair of neighbours that is more frequent than the
    pairs it overlaps, so that the most frequent ones win. It ends when no pair
    occurs ``least`` times. A rare pair never becomes frequent again; so after the
    first round, only frequent pairs and those beside a replaced one are counted.
    """
    symbols, rules = ids.astype(np.uint32), [np.empty((0, 2), np.uint32)]
    known, live = 0, np.ones(len(ids), bool)
    while len(symbols) > 1:
        live[-1] = False
        at = np.flatnonzero(live)
        pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        # Equal pairs in a row overlap; every second one counts.
        follows = np.append(False, (pairs[1:] == pairs[:-1]) & (at[1:] == at[:-1] + 1))[: len(at)]
        repeats = np.flatnonzero(follows)
        begins = np.flatnonzero(np.diff(repeats, prepend=-1) != 1)
        apart = ~follows
        apart[repeats] = (np.arange(len(repeats)) - np.repeat(begins, np.diff(np.append(begins, len(repeats))))) % 2 == 1
        bits = len(at).bit_length() + 1  # of a table that counts pairs; some share a slot
        slots = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)
        often = np.bincount(slots[apart], minlength=1 << bits)[slots] >= least
        at, apart = at[often], apart[often]
        distinct, which = np.unique(pairs[often], return_inverse=True)
        count = np.bincount(which[apart], minlength=len(distinct))
        often = count[which] >= least
        live[:] = False
        live[at[often]] = True
        at, which = at[often & apart], which[often & apart]
        if not len(at):
            break
        rank = count[which] * len(distinct) + which  # pairs of equal use are told apart by their numbers
        picked = np.ones(len(at), bool)
        overlap = at[1:] == at[:-1] + 1
        picked[1:] &= ~overlap | (rank[1:] > rank[:-1])
        picked[:-1] &= ~overlap | (rank[:-1] > rank[1:])
        at, which = at[picked], which[picked]
        good = np.bincount(which, minlength=len(distinct)) >= least  # the most frequent pair always is
        at, which = at[good[which]], which[good[which]]
        symbols[at] = first_rule + known + (np.cumsum(good) - 1)[which]
        live[at] = live[np.maximum(at - 1, 0)] = True
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, live = symbols[kept], live[kept]
        distinct = distinct[good]
        rules.append(np.stack([distinct >> np.uint64(32), distinct & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        known += len(distinct)
    return symbols, np.concatenate(rules)


def spans_of(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule stands for."""
    spans = np.zeros(len(rules), np.uint32)
    pending = np.arange(len(rules))
    while len(pending):
        parts = rules[pending].astype(np.int64) - first_rule
        lengths = np.where(parts < 0, 1, spans[np.maximum(parts, 0)])
        done = (lengths > 0).all(1)
        spans[pending[done]] = lengths[done].sum(1)
        pending = pending[~done]
    return spans


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    while (rule := symbols >= first_rule).any():
        widths = 1 + rule.astype(np.int64)
        at = np.cumsum(widths) - widths
        wider = np.repeat(symbols, widths)
        parts = rules[symbols[rule] - first_rule]
        wider[at[rule]], wider[at[rule] + 1] = parts[:, 0], parts[:, 1]
        symbols = wider
    return symbols


class Shard:
    """One row of a file set."""

    def __init__(self, row: dict):
        self.first_rule = row["first_rule"]
        self.rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
        self.spans = np.frombuffer(row["spans"], "<u4")
        self.symbols = np.frombuffer(row["symbols"], "<u4")

    def ids(self) -> np.ndarray:
        """All ids. Each rule is expanded once, and copied to every place that has it."""
        meant = expand(np.arange(self.first_rule, self.first_rule + len(self.rules), dtype=np.uint32), self.rules, self.first_rule)
        begins = np.cumsum(self.spans, dtype=np.int64) - self.spans
        rule = self.symbols >= self.first_rule
        used = self.symbols[rule] - self.first_rule
        widths = np.ones(len(rule), np.int64)
        widths[rule] = self.spans[used]
        ids = np.repeat(self.symbols, widths)
        ids[np.repeat(rule, widths)] = meant[ranges(begins[used], widths[rule])]
        return ids

    def read(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from position ``start``; only the symbols that cover them are expanded."""
        rule = self.symbols >= self.first_rule
        widths = np.ones(len(self.symbols), np.int64)
        widths[rule] = self.spans[self.symbols[rule] - self.first_rule]
        ends = np.cumsum(widths)
        a, b = np.searchsorted(ends, [start, start + length - 1], "right")
        skip = start - (ends[a] - widths[a]) if a < len(ends) else 0
        return expand(self.symbols[a : b + 1], self.rules, self.first_rule)[skip : skip + length]


def write_token_files(texts: DataFrame, key: str, tokenizer: str, end_id: int, path: str) -> None:
    """Encode each row's ``text``, end it with ``end_id``, and write the ids of all rows in ascending order of ``key``."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        part = TaskContext.get().partitionId()
        number, keys, counts, held = 0, [], [], []

        def shard() -> pa.RecordBatch:
            ids = np.concatenate(held)
            first_rule = int(ids.max()) + 1
            symbols, rules = compress(ids, first_rule)
            row = [part, number, pa.concat_arrays(keys), np.concatenate(counts), first_rule, rules.tobytes(), spans_of(rules, first_rule).tobytes(), symbols.tobytes()]
            return pa.record_batch([pa.array([x], kind) for x, kind in zip(row, kinds)], names)

        names = ["part", "number", "keys", "counts", "first_rule", "rules", "spans", "symbols"]
        for batch, data, bounds in batches_of(batches, size=ENCODED_BYTES):
            ids, cuts = encoder(data, bounds)
            kinds = [pa.int32(), pa.int32(), pa.list_(batch.schema[0].type), pa.list_(pa.int64()), pa.int64(), *[pa.binary()] * 3]
            keys.append(batch.column(0))
            counts.append(np.diff(cuts) + 1)
            held.append(np.insert(ids, cuts[1:], end_id))
            if sum(map(len, held)) >= SHARD_IDS:
                yield shard()
                number, keys, counts, held = number + 1, [], [], []
        if keys:
            yield shard()

    rows = texts.select(key, "text")
    kind = rows.schema[0].dataType.simpleString()
    schema = f"part int, number int, keys array<{kind}>, counts array<long>, first_rule long, rules binary, spans binary, symbols binary"
    with small_batches(texts.sparkSession):
        rows.repartitionByRange(key).sortWithinPartitions(key).mapInArrow(shards, schema).write.parquet(path)


def placed_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a file set, each with ``before``: the number of ids in all earlier shards."""
    files = spark.read.parquet(path)
    held = files.select("part", "number", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("held"))
    earlier = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    inside = held.withColumn("inside", F.sum("held").over(earlier))
    parts = held.groupBy("part").agg(F.sum("held").alias("held"))  # a row for each writing task
    across = parts.select("part", F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("across"))
    before = inside.join(across, "part").select("part", "number", (F.coalesce("inside", F.lit(0)) + F.coalesce("across", F.lit(0))).alias("before"))
    return files.join(before, ["part", "number"])


def read_token_files(spark: SparkSession, path: str, key: str, ids: bool = True) -> DataFrame:
    """Per document of a file set: key, start (ids of all documents before it),
    n_tokens, ids_crc32 and, if asked for, the ids (little-endian unsigned 32-bit)."""
    shards = placed_shards(spark, path)
    kind = shards.schema["keys"].dataType.elementType.simpleString()
    names = ["key", "start", "n_tokens", "ids_crc32", *["ids"] * ids]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {x: batch.column(x)[i] for x in batch.schema.names}
                counts = row["counts"].values.to_numpy()
                ends = np.cumsum(counts)
                raw = memoryview(Shard({x: row[x].as_py() for x in ("first_rule", "rules", "spans", "symbols")}).ids().astype("<u4").tobytes())
                each = [raw[4 * a : 4 * b] for a, b in zip(ends - counts, ends)]
                columns = [row["keys"].values, pa.array(row["before"].as_py() + ends - counts), pa.array(counts), pa.array(map(zlib.crc32, each), pa.int64())]
                yield pa.record_batch([*columns, *[pa.array(each, pa.binary())] * ids], names)

    schema = f"key {kind}, start long, n_tokens long, ids_crc32 long" + ", ids binary" * ids
    return shards.mapInArrow(split, schema).withColumnRenamed("key", key)


def file_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ids of all documents as token files in the shared folder, and describe what is read back.

    One row per row of ``documents``: doc_id, start, n_tokens (with the end id) and
    the CRC-32 of the ids. Null and empty texts have the end id alone. A null
    doc_id comes first; repeated doc_ids stand next to each other. Other columns
    are ignored. The files stay for other readers.
    """
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(documents(spark, tables), "doc_id", tokenizer_file(VOCABULARY), END_ID, path)
    return read_token_files(spark, path, "doc_id", ids=False)

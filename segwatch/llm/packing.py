"""Pack documents into training sequences of a fixed window, with hardly any padding.

Which lengths share a window is solved once on the histogram of lengths: every
way to fill the window with up to three pieces is listed, a non-negative
least-squares fit says how often to use each, and the counts are rounded. What
the rounding leaves over is cut at powers of two and packed greedily, largest
first; such parts always fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segwatch.llm.shared import documents, numbered, settled, small_batches, stored
from segwatch.llm.textbytes import batches_of
from segwatch.llm.token_ids import ENCODED_BYTES, library_encoder, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
WINDOW = 1024  # a power of two

FIT_STEPS = 300


def fillings(counts: np.ndarray) -> np.ndarray:
    """All ways to fill the window with one to three of the lengths that occur:
    rows of three lengths, ascending, 0 where there are fewer. ``counts[n]`` is how many pieces have length n."""
    window = len(counts) - 1
    a, b = np.meshgrid(np.arange(window + 1), np.arange(window + 1), indexing="ij")
    ways = np.stack([a, b, window - a - b], -1)[(a <= b) & (b <= window - a - b)]
    present = counts > 0
    present[0] = True
    return ways[present[ways].all(1)]


def fitted(ways: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to use each filling: non-negative least squares against the
    histogram, by accelerated projected gradients with a step for each filling."""
    used = counts > 0
    used[0] = False

    def uses(x: np.ndarray) -> np.ndarray:
        return sum(np.bincount(ways[:, k], x, len(counts)) for k in range(3)) * used

    def pull(y: np.ndarray) -> np.ndarray:
        return y[ways].sum(1)

    step = 1 / np.maximum(pull(uses(np.ones(len(ways)))), 1)
    x = ahead = np.zeros(len(ways))
    for k in range(steps):
        new = np.maximum(ahead - step * pull(uses(ahead) - counts * used), 0)
        ahead = new + k / (k + 3) * (new - x)
        x = new
    return x


def plan(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Where pieces go, and how many windows that fills.

    Rows of (length, first, end, window, offset): of the pieces of one length,
    numbered from 0, those from ``first`` up to ``end`` go one each into the
    windows from ``window`` on, at ``offset``. Later pieces are left over.
    """
    ways = fillings(counts)
    wanted = fitted(ways, counts)
    left, rows, windows = counts.tolist(), [], 0
    left[0] = 0
    taken = [0] * len(left)
    for i in np.argsort(-wanted, kind="stable").tolist():
        lengths = [n for n in ways[i].tolist() if n]
        uses = min(int(np.ceil(wanted[i])), *(left[n] // lengths.count(n) for n in lengths), left[lengths[0]])
        if uses <= 0:
            continue
        offset = 0
        for n in lengths:
            rows.append((n, taken[n], taken[n] + uses, windows, offset))
            taken[n] += uses
            left[n] -= uses
            offset += n
        windows += uses
    found = np.array(rows, np.int64).reshape(-1, 5)
    return found[np.lexsort((found[:, 1], found[:, 0]))], windows


def powers_of_two(n: int) -> list[int]:
    """The powers of two that make up n, largest first."""
    return [1 << k for k in reversed(range(n.bit_length())) if n >> k & 1]


def placed(pieces: DataFrame, order: list[str], window: int = WINDOW) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    ``pieces`` has ``start`` and ``length`` (1 to the window), and the columns of
    ``order``, ``start`` among them. A piece that no window takes whole is cut at
    powers of two; each part is a row with a ``start`` and ``length`` of its own.
    """
    spark = pieces.sparkSession
    counts = np.zeros(window + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # a row for each length at most
        counts[length] = n
    places, windows = plan(counts)
    given = np.bincount(places[:, 0], places[:, 2] - places[:, 1], window + 1).astype(np.int64)
    shared = spark.sparkContext.broadcast(places)  # three rows for each filling at most, whatever the corpus

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = shared.value
        width = int(max(rows[:, 2].max(initial=0), rank.max())) + 1
        at = np.maximum(np.searchsorted(rows[:, 0] * width + rows[:, 1], length.to_numpy() * width + rank.to_numpy(), "right") - 1, 0)
        own = rows[at] if len(rows) else np.zeros((len(rank), 5), np.int64)
        fits = (own[:, 0] == length) & (own[:, 2] > rank)
        return pd.DataFrame({"sequence_id": np.where(fits, own[:, 3] + rank - own[:, 1], -1), "offset": np.where(fits, own[:, 4], 0)})

    ranked = numbered(pieces, ["length"], order, "_rank")
    ranked = settled(ranked.withColumn("_place", place("length", "_rank")).drop("_rank"))
    whole = ranked.where("_place.sequence_id >= 0").select("*", "_place.*").drop("_place")
    sizes = F.array(*(F.lit(size).cast("long") for size in powers_of_two(2 * window - 1)))
    cut = ranked.where("_place.sequence_id < 0").drop("_place").withColumn("_size", F.explode(F.filter(sizes, lambda size: F.col("length").bitwiseAND(size) > 0)))
    larger = F.col("length") - F.col("length") % (2 * F.col("_size"))  # the parts before this one
    cut = cut.withColumns({"start": F.col("start") + larger, "length": F.col("_size")})
    return whole.unionByName(numbered(cut, ["_size"], order, "_rank").select("*", *packed_parts(counts - given, windows)).drop("_size", "_rank"))


def packed_parts(rest: np.ndarray, windows: int) -> list[Column]:
    """Sequence and offset of the parts of the ``rest`` (pieces left over, by length).

    Parts lie one after the other, largest first. As every size divides the
    larger ones, none crosses a window. The last, unfinished window is cut into
    sequences whose lengths are powers of two.
    """
    window = len(rest) - 1
    sizes = powers_of_two(2 * window - 1)
    amounts = [int(sum(n for length, n in enumerate(rest.tolist()) if length & size)) for size in sizes]
    begins = dict(zip(sizes, np.cumsum([0, *(s * n for s, n in zip(sizes, amounts))]).tolist()))
    total = sum(s * n for s, n in zip(sizes, amounts))
    position = F.element_at(F.create_map(*(F.lit(x).cast("long") for pair in begins.items() for x in pair)), F.col("_size").cast("long")) + F.col("_rank") * F.col("_size")
    sequence, offset = windows + F.floor(position / window), position % window
    at, ends = total - total % window, []
    for k, size in enumerate(powers_of_two(total % window)):
        ends.append((at, at + size, windows + total // window + k))
        at += size
    for start, end, number in ends:
        last = (position >= start) & (position < end)
        sequence, offset = F.when(last, number).otherwise(sequence), F.when(last, position - start).otherwise(offset)
    return [sequence.cast("long").alias("sequence_id"), offset.cast("long").alias("offset")]


def token_pieces(texts: DataFrame, key: str, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """The ids of every ``text`` with ``end_id`` behind them, in pieces of at most a window.

    Per piece: key, doc_tokens, start, length and ids (little-endian unsigned 32-bit numbers).
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        for batch, data, bounds in batches_of(batches, size=ENCODED_BYTES):
            ids, cuts = encoder(data, bounds)
            raw = memoryview(np.insert(ids, cuts[1:], end_id).astype("<u4").tobytes())
            rows, held = [], []
            for i, (a, b) in enumerate(zip((cuts[:-1] + np.arange(len(batch))).tolist(), (cuts[1:] + np.arange(1, len(batch) + 1)).tolist())):
                for start in range(a, b, window):
                    end = min(b, start + window)
                    rows.append((i, b - a, start - a, end - start))
                    held.append(raw[4 * start : 4 * end])
            table = np.array(rows, np.int64)
            columns = [batch.column(0).take(pa.array(table[:, 0])), *(pa.array(table[:, k]) for k in range(1, 4)), pa.array(held, pa.binary())]
            yield pa.record_batch(columns, ["key", "doc_tokens", "start", "length", "ids"])

    rows = texts.select(key, "text")
    schema = f"key {rows.schema[0].dataType.simpleString()}, doc_tokens long, start long, length long, ids binary"
    return rows.mapInArrow(pieces, schema).withColumnRenamed("key", key)


def packed(texts: DataFrame, key: str, tokenizer: str) -> DataFrame:
    """Every piece of every text with its ids and place: key, start, length, ids, doc_tokens, sequence_id, offset.

    The ids of a sequence are those of its pieces, by ascending offset. Places
    are worked out without the ids, which join them at the end and so move once.
    """
    with small_batches(texts.sparkSession):
        pieces = stored(token_pieces(texts, key, tokenizer, END_ID).withColumn("_piece_id", F.monotonically_increasing_id()), "pieces")
    places = placed(pieces.drop("ids"), [key, "start", "doc_tokens", "_piece_id"])
    rows = places.join(pieces.select("_piece_id", F.col("start").alias("_from"), "ids"), "_piece_id")
    own = F.substr("ids", (4 * (F.col("start") - F.col("_from")) + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return rows.select(key, "start", "length", own.alias("ids"), "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; only sequences that are shorter powers of two stay unfilled.

    One row per piece, with the CRC-32 of its ids. Null and empty texts are one
    end id. Repeated rows are packed one by one; other columns are ignored; an
    empty table gives no pieces.
    """
    rows = packed(documents(spark, tables), "doc_id", tokenizer_file(VOCABULARY))
    return rows.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

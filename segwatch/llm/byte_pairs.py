"""Byte-level BPE by replaying the ranked merges over many pieces at once, and decoding."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from segwatch.llm.shared import documents
from segwatch.llm.textbytes import batches_of
from segwatch.llm.token_ids import ChunkEncoder, in_a_row, tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"

# How texts are split before merging; it belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = 1 << 40

#: Pieces that are merged together, and token pairs that a worker remembers.
PIECES = 1 << 14
REMEMBERED_PAIRS = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """The ids of all tokens: a token's id is the rank of the merge that makes it."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Applies the ranked merges to many pieces at once.

    All pieces lie in one row of tokens, linked to their neighbours. An index
    leads from each mergeable pair, by its rank, to the positions where it
    stands. The lowest rank comes next; it is merged at each of its positions,
    from left to right, and only the two pairs that touch the new token are
    looked up again. Should a merge make a pair of a lower rank, that one goes first.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        first = [[ranks.get(bytes([a, b]), NO_PAIR) for b in range(256)] for a in range(256)]
        self.first = np.array(first)
        self.pairs: dict[int, int] = {}  # the rank of each pair of tokens met so far

    def __call__(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece. A piece that is a token itself stays whole."""
        found = [[self.ranks[p]] if p in self.ranks else [] for p in pieces]
        rows = [i for i, ids in enumerate(found) if not ids and pieces[i]]
        if not rows:
            return found
        lengths = np.array([len(pieces[i]) for i in rows])
        data = np.frombuffer(b"".join(pieces[i] for i in rows), np.uint8)
        last = np.cumsum(lengths) - 1
        ranked = np.full(len(data), NO_PAIR)
        ranked[:-1] = self.first[data[:-1], data[1:]]
        ranked[last] = NO_PAIR  # no pair reaches over the end of a piece
        order = np.argsort(ranked, kind="stable")
        present, begins = np.unique(ranked[order], return_index=True)
        index = dict(zip(present.tolist(), (x.tolist() for x in np.split(order, begins[1:]))))
        index.pop(NO_PAIR, None)
        after = np.arange(1, len(data) + 1)
        after[last] = -1
        before = np.arange(-1, len(data) - 1)
        before[last - lengths + 1] = -1
        ids = np.array(self.merge(self.bytes[data].tolist(), ranked.tolist(), before.tolist(), after.tolist(), index))
        for i, row in zip(rows, np.split(ids, last[:-1] + 1)):
            found[i] = row[row >= 0].tolist()
        return found

    def merge(self, tokens: list[int], pair: list[int], before: list[int], after: list[int], index: dict[int, list[int]]) -> list[int]:
        """The tokens after all merges; -1 where a token went into its left neighbour."""
        queue = list(index)
        heapify(queue)
        known = self.pairs
        while queue:
            rank = heappop(queue)
            places = index.pop(rank, ())
            if len(places) > 1:
                places.sort()
            for done, at in enumerate(places, 1):
                if pair[at] != rank:
                    continue
                gone = after[at]
                right = after[gone]
                left = before[at]
                tokens[at], tokens[gone] = rank, -1
                pair[at] = pair[gone] = NO_PAIR
                after[at] = right
                lowest = rank
                if right >= 0:
                    before[right] = at
                    both = rank << 32 | tokens[right]
                    new = known.get(both)
                    if new is None:
                        new = self.look(both)
                    if new != NO_PAIR:
                        pair[at] = new
                        if new in index:
                            index[new].append(at)
                        else:
                            index[new] = [at]
                            heappush(queue, new)
                        lowest = min(lowest, new)
                if left >= 0:
                    both = tokens[left] << 32 | rank
                    new = known.get(both)
                    if new is None:
                        new = self.look(both)
                    pair[left] = new
                    if new != NO_PAIR:
                        if new in index:
                            index[new].append(left)
                        else:
                            index[new] = [left]
                            heappush(queue, new)
                        lowest = min(lowest, new)
                if lowest < rank and done < len(places):
                    index[rank] = places[done:]
                    heappush(queue, rank)
                    break
        return tokens

    def look(self, both: int) -> int:
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        rank = self.pairs[both] = self.ranks.get(self.tokens[both >> 32] + self.tokens[both & 0xFFFFFFFF], NO_PAIR)
        return rank


@lru_cache(1)
def merge_encoder(path: str) -> ChunkEncoder:
    """Encode texts by the ranks in a file: split them, then replay the merges over all
    new pieces. A worker process keeps what it has learned for its next tasks."""
    replay = MergeReplay(read_ranks(path))
    split = regex.compile(PATTERN).findall

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [[p.encode() for p in split(x)] for x in texts]
        distinct = list(dict.fromkeys(chain.from_iterable(pieces)))
        ids = dict(zip(distinct, chain.from_iterable(replay(distinct[k : k + PIECES]) for k in range(0, len(distinct), PIECES))))
        return in_a_row([list(chain.from_iterable(map(ids.__getitem__, row))) for row in pieces])

    return ChunkEncoder(encode)


class Decoder:
    """The bytes of token ids."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def __call__(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encoded(texts: DataFrame, key: str, path: str) -> DataFrame:
    """The key and ``ids`` (little-endian unsigned 32-bit numbers) of every row with a ``text``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merge_encoder(path)
        for batch, data, bounds in batches_of(batches):
            ids, cuts = encoder(data, bounds)
            raw = memoryview(ids.astype("<u4").tobytes())
            yield pa.record_batch([batch.column(0), pa.array([raw[4 * a : 4 * b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["key", "ids"])

    rows = texts.select(key, "text")
    return rows.mapInArrow(encode, f"key {rows.schema[0].dataType.simpleString()}, ids binary").withColumnRenamed("key", key)


def round_trips(texts: DataFrame, key: str, path: str) -> DataFrame:
    """Encode every ``text`` and decode its ids: key, n_tokens, ids_sha256 and decoded_sha256 (lowercase hex)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, text_of = merge_encoder(path), Decoder(path)
        for batch, data, bounds in batches_of(batches):
            ids, cuts = encoder(data, bounds)
            each = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            digests = [[hashlib.sha256(x).hexdigest() for x in rows] for rows in ((x.astype("<u4") for x in each), map(text_of, each))]
            yield pa.record_batch([batch.column(0), pa.array(np.diff(cuts)), *map(pa.array, digests)], names)

    names = ["key", "n_tokens", "ids_sha256", "decoded_sha256"]
    rows = texts.select(key, "text")
    schema = f"key {rows.schema[0].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(describe, schema).withColumnRenamed("key", key)


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document with a multilingual byte-level vocabulary and decode the ids again.

    One row per row of ``documents``: doc_id, n_tokens, the digest of the ids and
    the digest of the decoded bytes. Null and empty texts have no ids. Repeated
    rows stay; other columns are ignored.
    """
    return round_trips(documents(spark, tables), "doc_id", tokenizer_file(RANKS))

"""Token ids of whole texts, encoding every distinct chunk about once for each worker process.

A chunk is a word with the blanks before it, or the signs that follow a letter in it.
Tokenizers that split texts into words and signs before they merge give the same ids
for a text as for its chunks in a row, as long as a cut never falls inside a run of white space.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

from segwatch.llm.textbytes import BLANKS, LOWER, hashes, ranges, spans

#: Distinct chunks that a worker remembers (about 40 bytes each); beyond it, those that never came back are forgotten.
REMEMBERED = 1 << 19

#: Chunks that the library encodes at once.
AT_ONCE = 1024

#: Text bytes to encode at once. All steps take arrays with eight bytes for each of them, and a worker keeps that room.
ENCODED_BYTES = 1 << 19

#: A chunk that stands between words when the library encodes them as one text.
MARK = " 0"

# UTF-8 endings of white space beyond ASCII: U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WIDE_BLANKS = ["\x85", "\xa0", " ", *map(chr, range(0x2000, 0x200B)), " ", " ", " ", " ", "　"]

# Kinds of ASCII characters; everything else is 0.
LETTER, SIGN = 1, 2
KINDS = np.array([LETTER if chr(b).isalpha() else SIGN if 0x20 < b < 0x7F else 0 for b in range(128)] + [0] * 128, np.uint8)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def chunk_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where chunks begin. They cover all bytes, and none crosses the bounds of a text."""
    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    _, ends = spans(~blank[data], bounds)
    after_wide = np.zeros(len(ends), bool)
    for tail in {x.encode() for x in WIDE_BLANKS}:
        n = len(tail)
        at = np.flatnonzero((ends >= n) & (data[ends - 1] == tail[-1]) & ~after_wide) if len(ends) else ends
        match = np.ones(len(at), bool)
        for k in range(2, n + 1):
            match &= data[ends[at] - k] == tail[-k]
        after_wide[at[match]] = True
    kind = KINDS[data]
    signs = np.flatnonzero((kind[:-1] == LETTER) & (kind[1:] == SIGN)) + 1
    cut = np.zeros(len(data) + 1, bool)
    for cuts in (ends[~after_wide], signs, bounds):
        cut[cuts] = True
    return np.flatnonzero(cut[:-1])


def in_a_row(found: list[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each string has."""
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths


class ChunkEncoder:
    """Encode batches of texts; ``encode`` gives the ids of a list of strings in a row, and how many each has.

    With ``any_case``, the ids don't depend on case, and chunks that differ in it are one.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], any_case: bool = False, remembered: int = REMEMBERED):
        self.encode, self.any_case, self.remembered = encode, any_case, remembered
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)  # sorted hashes, each with its place in pool
        self.starts = self.lengths = np.empty(0, np.int64)
        self.again = np.empty(0, bool)  # came back in a later batch
        self.pool = np.empty(0, np.uint32)

    def forget_rare(self) -> None:
        """Keep the chunks that came back since the last time, unless they alone take most of the room."""
        kept = self.again
        if 2 * np.count_nonzero(kept) > self.remembered:
            return self.forget()
        self.keys, self.lengths = self.keys[kept], self.lengths[kept]
        self.pool = self.pool[ranges(self.starts[kept], self.lengths)]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.again = np.zeros(len(self.keys), bool)

    def learn(self, keys: np.ndarray, texts: list[str]) -> None:
        ids, lengths = self.encode(texts)
        at = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, at, len(self.pool) + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.again = np.insert(self.again, at, False)
        self.keys = np.insert(self.keys, at, keys)
        self.pool = np.concatenate([self.pool, ids])

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 bounds of each text's ids."""
        starts = chunk_starts(data, bounds)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        if self.any_case and len(starts):
            # Only chunks of ASCII: a mark behind a letter may combine with one case of it alone.
            plain = np.bitwise_or.reduceat(data, starts) < 128
            data = np.where(np.repeat(plain, ends - starts), LOWER[data], data)
        keys, first, place = np.unique(hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.remembered:
            self.forget_rare()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        self.again[at[~new]] = True
        if new.any():
            raw = data.tobytes()
            self.learn(keys[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[new]], ends[first[new]])])
            at = np.searchsorted(self.keys, keys)
        known = at[place]
        lengths = self.lengths[known]
        ids = self.pool[ranges(self.starts[known], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, before[np.searchsorted(starts, bounds)]


@lru_cache(1)
def library_encoder(path: str) -> ChunkEncoder:
    """Encode texts with the tokenizers library; strings of special tokens are ordinary
    text. A worker process keeps what it has learned for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    any_case = '"Lowercase"' in str(json.loads(tokenizer.to_str())["normalizer"]).replace("'", '"')

    def each(texts: list[str]) -> list[list[int]]:
        return [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    mark = each([MARK])[0]

    def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One text with marks between the words takes the library far less time than many short ones."""
        ids = np.array(each([MARK.join(texts)])[0], np.uint32)
        ends = np.flatnonzero(ids == mark[0])
        if len(mark) != 1 or len(ends) != len(texts) - 1:
            return in_a_row(each(texts))
        return np.delete(ids, ends), np.diff(ends, prepend=-1, append=len(ids)) - 1

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Letters behind one space never make up a mark, nor join with what stands beside them.
        word = np.fromiter((x[:1] == " " and x[1:].isalpha() for x in texts), bool, len(texts))
        order = np.argsort(~word, kind="stable")
        plain = np.count_nonzero(word)
        # The library's results take far more room than their ids, so only a few are held at a time.
        found = [words([texts[i] for i in order[k : min(k + AT_ONCE, plain)]]) for k in range(0, plain, AT_ONCE)]
        found += [in_a_row(each([texts[i] for i in order[k : k + AT_ONCE]])) for k in range(plain, len(texts), AT_ONCE)]
        ids, counts = map(np.concatenate, zip(*found))
        back = np.argsort(order)
        return ids[ranges((np.cumsum(counts) - counts)[back], counts[back])], counts[back]

    return ChunkEncoder(encode, any_case)

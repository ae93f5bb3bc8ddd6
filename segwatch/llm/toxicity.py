"""Toxicity of texts by a weighted lexicon, learned from labelled texts.

Texts are folded first: letters that only look different, accents, capitals and
digits that stand for letters become plain small letters. A lexicon entry is a
word or the beginning of words; its weight is the logarithm of how much more
often it occurs in toxic texts than in others. Phrases in which an entry is
harmless are exceptions. All entries and exceptions are found in one pass over a
text, and what they weigh, by itself and for the text's length, gives the score.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwatch.llm.shared import documents, settled

#: Labelled texts of each class that the lexicon and the score are fitted to, at most.
LEARNED_TEXTS = 20_000
#: Toxic texts that an entry must occur in, and harmless ones that an exception must occur in.
LEAST_TEXTS = 3
#: An entry seen in so many toxic texts has half of the weight that its share alone would give it.
DOUBT = 8
#: The least weight of an entry: the logarithm of how many times more often it occurs in toxic texts than in others.
LEAST_WEIGHT = 1.5
#: Entries at most; the heaviest stay.
ENTRIES = 5_000
#: Lengths of word beginnings.
BEGINNINGS = range(4, 9)

TOXIC_FROM = 0.7

# Letters of other scripts that look like Latin ones: Cyrillic, then Greek.
LOOKALIKES = dict(zip("авеёкмнорстухіјѕԁɡ" + "αβεικνορτυχ", "abeekmhopctyxijsdg" + "abeiknoptux"))
# Digits and signs written for letters.
STAND_INS = dict(zip("013457@$", "oieastas"))


class Folding(dict):
    """A table for ``str.translate`` that keeps the length of a text: letters become plain small ones, all else blanks."""

    def __missing__(self, code: int) -> str:
        small = chr(code).lower()[:1]
        plain = LOOKALIKES.get(small) or unicodedata.normalize("NFKD", small)[:1].lower()
        plain = STAND_INS.get(plain) or LOOKALIKES.get(plain, plain)
        self[code] = plain if plain.isalpha() else " "
        return self[code]


FOLDING = Folding()
#: Marks letters and leaves out what only stands for them, so that plain numbers aren't read as words.
LETTERS = type("Letters", (dict,), {"__missing__": lambda self, code: self.setdefault(code, "a" if chr(code).isalpha() else " ")})()


def folded_text(text: str) -> str:
    """The words of a text, each between blanks."""
    return f" {text.translate(FOLDING)} "


def features(text: str) -> set[str]:
    """What may become a lexicon entry: every word between blanks, and its beginnings after a blank."""
    words = {word for word in text.split() if len(word) > 2}
    return {f" {word} " for word in words} | {f" {word[:n]}" for word in words for n in BEGINNINGS if n < len(word)}


@dataclass(frozen=True)
class Lexicon:
    """``entries`` with their weights, ``exceptions``, and the ``curve`` from weights to a score."""

    entries: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        finder = ahocorasick.Automaton()
        for phrase in self.exceptions:
            finder.add_word(phrase, (len(phrase), None))
        for entry, weight in self.entries.items():
            finder.add_word(entry, (len(entry), weight))
        finder.make_automaton()
        return finder

    def matches(self, text: str, original: str) -> list[tuple[int, int, float]]:
        """Start, end and weight of the entries in a folded text; of those that begin together, the heaviest.

        Entries inside an exception don't count, nor do words without a single letter.
        """
        if not self.entries:
            return []
        found, harmless = {}, []
        for last, (length, weight) in self.finder.iter(text):
            start = last + 1 - length
            if weight is None:
                harmless.append((start, last + 1))
            elif start not in found or weight > found[start][1]:
                found[start] = (last + 1, weight)
        hits = [(start, end, weight) for start, (end, weight) in found.items() if not original[start : end - 1].translate(LETTERS).isspace()]
        return [hit for hit in hits if not any(a <= hit[0] and hit[1] <= b for a, b in harmless)] if harmless else hits

    def measures(self, original: str) -> tuple[float, float]:
        """What the matches in a text weigh together, and for each of its words; both as logarithms."""
        text = folded_text(original)
        weight = sum(weight for _, _, weight in self.matches(text, original))
        return float(np.log1p(weight)), float(np.log1p(100 * weight / max(text.count(" "), 1))) if weight else 0.0

    def score(self, measures: np.ndarray) -> np.ndarray:
        """From 0 to 1: how likely texts with such measures (one row each) are toxic."""
        bias, *slopes = self.curve
        return 1 / (1 + np.exp(-np.clip(bias + measures @ np.array(slopes), -40, 40)))


def counted(texts: DataFrame, tell) -> DataFrame:
    """For everything that ``tell(text)`` names: in how many toxic and harmless texts it is named."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = Counter(), Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[toxic].update(tell(text))
            names = list(sums[0] | sums[1])
            yield pa.record_batch([pa.array(names, pa.string()), *(pa.array([sums[k][name] for name in names], pa.int64()) for k in (1, 0))], ["name", "toxic", "harmless"])

    parts = texts.select("text", "toxic").mapInArrow(count, "name string, toxic long, harmless long")
    return parts.groupBy("name").agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))


def curve_of(measures: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression with slopes of at least 0, by Newton's method; a weak pull to 0 keeps it finite."""
    rows = np.column_stack([np.ones(len(measures)), measures])
    pull = np.diag([1e-3] + [1e-2] * measures.shape[1])
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        likely = 1 / (1 + np.exp(-np.clip(rows @ weights, -40, 40)))
        slope = rows.T @ (toxic - likely) - pull @ weights
        weights = weights + np.linalg.solve((rows * (likely * (1 - likely))[:, None]).T @ rows + pull, slope)
        weights[1:] = np.maximum(weights[1:], 0)
    return tuple(weights.tolist())


def learned(texts: DataFrame) -> Lexicon:
    """A lexicon from labelled texts: ``text`` and ``toxic`` (0 or 1). It is empty unless there are texts of both kinds."""
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({})
    odds = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("harmless") + 0.5) / (sizes[0] + 1))
    heavy = counted(texts, lambda text: features(folded_text(text))).where(F.col("toxic") >= LEAST_TEXTS)
    # What only a few texts show weighs less.
    heavy = heavy.withColumn("weight", odds * F.col("toxic") / (F.col("toxic") + DOUBT))
    heavy = heavy.where(F.col("weight") >= LEAST_WEIGHT).orderBy(F.desc("weight"), "name").limit(ENTRIES)
    weights = {row["name"]: row["weight"] for row in heavy.collect()}
    # An entry says nothing new if one of its beginnings weighs as much.
    entries = {name: weight for name, weight in weights.items() if all(weights.get(name[:n], 0) < weight for n in range(len(name)))}

    # A word before or after an entry makes it harmless where texts with both are mostly harmless.
    words_only = Lexicon(entries)

    def phrases(original: str) -> set[str]:
        text, found = folded_text(original), set()
        for start, end, _ in words_only.matches(text, original):
            end = text.index(" ", max(end - 1, start + 1)) + 1
            before, after = text.rfind(" ", 0, max(start, 0)), text.find(" ", end)
            found |= {text[before : end]} if start > 0 and before + 1 < start else set()
            found |= {text[start : after + 1]} if after > end else set()
        return found

    harmless = counted(texts, phrases).where((F.col("harmless") >= LEAST_TEXTS) & (odds < 0)).orderBy(F.desc("harmless"), "name").limit(ENTRIES)
    lexicon = Lexicon(entries, frozenset(row["name"] for row in harmless.collect()))
    fit = measured(texts, ["toxic"], lexicon).drop("score").toPandas()  # three numbers for each learned text
    return Lexicon(entries, lexicon.exceptions, curve_of(fit[["weight", "density"]].to_numpy(), fit["toxic"].to_numpy()))


def measured(texts: DataFrame, keep: list[str], lexicon: Lexicon) -> DataFrame:
    """The ``keep`` columns of each row, the measures of its ``text``, and its score. A null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([lexicon.measures(text or "") for text in batch.column(len(keep)).to_pylist()]).reshape(-1, 2)
            columns = [*batch.columns[: len(keep)], *map(pa.array, (found[:, 0], found[:, 1], lexicon.score(found)))]
            yield pa.record_batch(columns, [*keep, "weight", "density", "score"])

    rows = texts.select(*keep, "text")
    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema[: len(keep)])
    return rows.mapInArrow(measure, f"{kinds}, weight double, density double, score double")


def labelled_sample(texts: DataFrame, labels: DataFrame, key: str, most: int = LEARNED_TEXTS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``most`` texts of each class, chosen by a hash of the key. Rows without a label are left out."""
    kept = labels.where(F.col("toxic").isin(0, 1)).select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["key"])
    by_chance = [F.xxhash64("key"), "key"]
    chosen = [kept.where(F.col("toxic") == k).orderBy(*by_chance).limit(most) for k in (0, 1)]
    chosen = settled(chosen[0].unionByName(chosen[1]))
    texts = texts.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return settled(texts.join(F.broadcast(chosen), "key").select("text", "toxic"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic each document is, with a lexicon learned from two thirds of the labelled ones.

    One row per row of ``documents``: doc_id, held_out (its label, if any, wasn't
    used), score from 0 to 1, and predicted. Only the text decides on a score. Null
    and empty texts have that of a text without any entry; texts of any length are
    read whole; repeated rows have equal scores; other columns are ignored.
    Without labels of both classes, every score is 0.5.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    texts = documents(spark, tables)
    labels = spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet").where(~held_out)
    lexicon = learned(labelled_sample(texts, labels, "doc_id"))
    rows = measured(texts.select("doc_id", "text"), ["doc_id"], lexicon)
    return rows.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))

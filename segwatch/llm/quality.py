"""Quality rules with limits that adapt to each language and source.

A fixed cutoff that suits news is wrong for source code. Here the limit of a
measure follows from its quartiles among the texts of the same language and source,
read from quantile sketches: counts of values in buckets that grow by 5 %.
Such sketches merge by addition, so a language's follows from those of its
sources. The fewer texts a source has, the more its language counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwatch.llm.shared import documents, settled

BLANKS = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
LEAST_WORDS = 20

#: A text may lie so many times the distance between the quartiles above the upper one.
TIMES_SPREAD = 3.0
#: The least such margin, for groups whose texts hardly differ.
LEAST_MARGIN = {"symbol_share": 0.05, "dup_line_share": 0.2, "repeat_share": 0.1, "word_length": 2.0}
#: No limit of a share is higher.
HIGHEST_SHARE = 0.95
#: The whole language counts as much as so many texts of the source itself.
LANGUAGE_WEIGHT = 20

BUCKET_GROWTH = 1.05
LOWEST = 0.001  # smaller values count as 0


def measured(texts: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of each ``text``; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    columns = texts.columns
    parts = {"_words": F.array_remove(F.split(text, BLANKS), ""), "_lines": lines, "_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))}
    rows = once(texts, columns, parts)
    rows = once(rows, [*columns, *parts], {"_windows": window_hashes("_words")})
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = once(rows, [*columns, *parts], {"_sorted": ordered})
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.col("_symbols"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(repeated_words("_sorted"), F.lit(0)),
    }
    return once(rows, columns, {name: x.cast("long") for name, x in measures.items()})


def once(rows: DataFrame, columns: list[str], made: dict[str, Column]) -> DataFrame:
    """``columns`` of the rows and ``made`` ones. A generated row holds the new values, so
    that later filters and projections read them instead of working them out anew."""
    return rows.select(*columns, F.inline(F.array(F.struct(*(x.alias(name) for name, x in made.items())))))


def window_hashes(words: str) -> Column:
    """A hash of every run of REPEAT_WORDS words."""
    last = F.size(words) - REPEAT_WORDS
    window = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(REPEAT_WORDS))))
    return F.when(last >= 0, window).otherwise(F.array().cast("array<bigint>"))


def repeated_words(windows: str) -> Column:
    """How many words lie in windows that occur twice or more; ``windows`` holds (hash, position), sorted."""
    twice = F.filter(windows, lambda x, k: (F.get(windows, k - 1).h == x.h).eqNullSafe(True) | (F.get(windows, k + 1).h == x.h).eqNullSafe(True))
    starts = F.sort_array(F.transform(twice, lambda x: x.i))
    # Each window adds the words that the one before it didn't have.
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(-REPEAT_WORDS).alias("last")),
        lambda a, s: F.struct((a.words + F.least(F.lit(REPEAT_WORDS), s - a.last)).alias("words"), s.alias("last")),
        lambda a: a.words,
    )


def rates() -> dict[str, Column]:
    """The measures that have limits: shares between 0 and 1, and the mean length of words."""
    parts = {
        "symbol_share": ("n_symbols", "word_chars"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_share": ("n_repeat_words", "n_words"),
        "word_length": ("word_chars", "n_words"),
    }
    return {name: F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0)) for name, (a, b) in parts.items()}


def sketches(measures: DataFrame) -> DataFrame:
    """For every language, source and measure, how many texts fall in each bucket."""
    each = F.explode(F.create_map(*(x for name, rate in rates().items() for x in (F.lit(name), rate)))).alias("measure", "value")
    bucket = F.when(F.col("value") >= LOWEST, F.ceil(F.log(F.col("value") / LOWEST) / F.log(F.lit(BUCKET_GROWTH)))).otherwise(-1)
    return measures.select("lang", "source", each).groupBy("lang", "source", "measure", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("texts"))


def quartiles(sketch: DataFrame, group: list[str]) -> DataFrame:
    """The lower and upper quartile of each measure, to within 5 %, and the number of texts, for each group."""
    whole = Window.partitionBy(*group, "measure")
    merged = sketch.groupBy(*group, "measure", "bucket").agg(F.sum("texts").alias("texts"))
    below = merged.withColumns({"all": F.sum("texts").over(whole), "below": F.sum("texts").over(whole.orderBy("bucket"))})

    def quartile(k: int) -> Column:
        bucket = F.min(F.when(4 * F.col("below") >= k * F.col("all"), F.col("bucket")))
        return F.when(bucket < 0, 0.0).otherwise(F.lit(LOWEST) * F.pow(F.lit(BUCKET_GROWTH), bucket))

    return below.groupBy(*group, "measure").agg(F.struct(quartile(1).alias("lower"), quartile(3).alias("upper")).alias("quartiles"), F.max("all").alias("texts"))


def limits(measures: DataFrame) -> DataFrame:
    """The highest allowed value of each measure for every language and source (``symbol_share_limit`` and so on)."""
    sketch = settled(sketches(measures))
    own = quartiles(sketch, ["lang", "source"])
    language = quartiles(sketch, ["lang"]).select(F.col("lang").alias("_lang"), F.col("measure").alias("_measure"), F.col("quartiles").alias("_quartiles"))
    both = own.join(language, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("measure") == F.col("_measure")))
    share = F.col("texts") / (F.col("texts") + LANGUAGE_WEIGHT)
    lower, upper = (share * F.col(f"quartiles.{end}") + (1 - share) * F.col(f"_quartiles.{end}") for end in ("lower", "upper"))
    each = []
    for name, margin in LEAST_MARGIN.items():
        limit = upper + F.greatest(TIMES_SPREAD * (upper - lower), F.lit(margin))
        if name.endswith("_share"):  # at most halfway from the upper quartile to 1
            limit = F.least(limit, (1 + upper) / 2, F.lit(HIGHEST_SHARE))
        each.append(F.max(F.when(F.col("measure") == name, limit)).alias(f"{name}_limit"))
    return both.groupBy("lang", "source").agg(*each)


def judged(measures: DataFrame, allowed: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short or repetitive by any standard) and ``kept`` (within its group's limits as well)."""
    allowed = allowed.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    rows = measures.join(allowed, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    within = F.lit(True)
    for name, rate in rates().items():
        within &= rate <= F.col(f"{name}_limit")
    return rows.drop("_lang", "_source").withColumns({"base_failed": failed, "kept": ~failed & within})


def good_texts(texts: DataFrame) -> DataFrame:
    """The rows whose text passes, unchanged. ``texts`` has lang, source and text; its limits come from all its rows."""
    allowed = settled(limits(measured(texts.select("lang", "source", "text")).drop("text")))
    rows = measured(texts.select(F.struct("*").alias("row"), "lang", "source", "text"))
    return judged(rows, allowed).where("kept").select("row.*")


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Measure and judge every document; the limits of its language and source are in the last columns.

    One row per row of ``documents``. Null and empty texts have no words and
    fail. Null languages and sources are groups of their own. Other columns are ignored.
    """
    measures = settled(measured(documents(spark, tables).select("doc_id", "lang", "source", "text")).drop("text"))
    rows = judged(measures, limits(measures))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select("doc_id", *counts, "base_failed", "kept", "lang", "source", *(f"{x}_limit" for x in LEAST_MARGIN))

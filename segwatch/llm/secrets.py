"""Credentials in texts: candidates by their form, and a random forest that removes the false ones.

The forest sees how long a candidate is, how its characters change between kinds, how much of
it common words cover, and what the words beside it and the path of its text say.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segwatch.llm.quality import BLANKS
from segwatch.llm.shared import documents, settled

# Keys in formats that providers publish.
PROVIDED = r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})(?![A-Za-z0-9])"
# Twelve or more characters of a key, one of them a digit.
KEY_LIKE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}"

NAMES = "password|passwd|pwd|secret|token|api_?key|access_?key|auth|credentials?|bearer"
NAMED = rf"(?i:{NAMES})['\"]?[ \t-\r]*(?:=>|:=|=|:)[ \t-\r]*"
ASSIGNED = rf"{NAMED}['\"]?$"
# A value in quotes reaches to the closing one on its line; any other to the next blank, without the marks that close a sentence or call.
VALUE = r"""(?<=")[^"\n][^\n]*?(?<!\\)(?=")|(?<=')[^'\n][^\n]*?(?<!\\)(?=')|[^ \t-\r"'][^ \t-\r]*?(?=[,;.)\]}"']{0,3}(?:[ \t-\r]|$)|,["'])"""
#: What may be a credential: any value assigned to a name that credentials have (group 2, behind group 1), or a key by its form (group 3).
CANDIDATE = rf"({NAMED}['\"]?)({VALUE})|({PROVIDED}|{KEY_LIKE})"
# Put around candidates while a text is taken apart; Unicode keeps both for such inner use.
OPEN, CLOSE = "\ufdd0", "\ufdd1"

# Certain to be none: plain numbers, dates and times, digests that are named as such, and code in the place of a value.
HARMLESS = r"^[0-9/_+-]+$"
DIGEST_NAMES = r"(?i)(?:^|[^a-z])(?:commit|sha-?(?:1|256)?|md5|checksum|digest|uuid|guid|revision|isbn|etag)\W*$"
EXPRESSION = r"^[A-Za-z_][A-Za-z0-9_]*(?:(?:\.|->|::)[A-Za-z_][A-Za-z0-9_]*)*[(\[]|^\$[{(]|^\{\{|^<[^>]+>|^(?i:none|null|nil|true|false|undefined|str|string|bytes)\b"
SAMPLE_PATHS = r"(?i)test|example|sample|mock|fixture|dummy|doc"

#: Labelled findings of each class that train the forest, at most.
TRAINING_ROWS = 20_000
#: Words with at least this share of all words are the dictionary; there are 1 / COMMON_WORD at most.
COMMON_WORD = 0.0005
TREES, DEPTH = 20, 6

REDACTED = "[secret]"


def candidates(texts: DataFrame, key: str, path: str) -> DataFrame:
    """One row per candidate: key, path, place (number of the word where it starts, from 0), value, before (the text just before it) and after (the text just after it)."""
    text = F.regexp_replace(F.translate(F.coalesce("text", F.lit("")), OPEN + CLOSE, "  "), r"^[ \t-\r]+", "")
    marked = F.regexp_replace(text, CANDIDATE, f"$1{OPEN}$2$3{CLOSE}")
    words = F.split(marked, r"(?<=[ \t-\r])(?=[^ \t-\r])")  # each with the blanks behind it
    rows = texts.select(F.col(key).alias("key"), F.col(path).alias("path"), F.when(marked.contains(OPEN), words).alias("words"))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).contains(OPEN))
    found = rows.where("words IS NOT NULL").select("key", "path", "words", F.explode(places).alias("place"))
    word, following = F.get("words", F.col("place")), F.coalesce(F.get("words", F.col("place") + 1), F.lit(""))
    # A value with blanks ends in a later word.
    inside = F.locate(CLOSE, F.substring_index(word, OPEN, -1)) == 0
    rest = F.concat(F.substring_index(F.array_join(F.slice("words", F.col("place") + 2, F.size("words")), ""), CLOSE, 1), F.lit(CLOSE))
    earlier = F.concat(*(F.coalesce(F.get("words", F.col("place") - k), F.lit("")) for k in (2, 1)))
    parts = F.split(F.when(inside, F.concat(word, rest)).otherwise(F.concat(word, F.translate(following, OPEN + CLOSE, ""))), OPEN)
    found = found.select("key", "path", F.col("place").cast("long").alias("place"), earlier.alias("earlier"), parts.alias("parts"))
    each = found.select("*", F.posexplode("parts").alias("part", "own")).where("part > 0")
    before = F.translate(F.concat("earlier", F.array_join(F.slice("parts", F.lit(1), F.col("part")), "")), CLOSE + OPEN, "")
    return each.select("key", "path", "place", F.substring_index("own", CLOSE, 1).alias("value"), F.regexp_replace(before, BLANKS, " ").alias("before"), F.substring_index("own", CLOSE, -1).alias("after"))


def common_words(texts: DataFrame) -> list[str]:
    """The frequent words of all texts in lower case (four letters or more): 1 / COMMON_WORD at most."""
    each = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word") >= 4)
    return sorted(each.stat.freqItems(["word"], COMMON_WORD).first()[0] or [])


def changes(value: Column) -> Column:
    """How often two neighbouring characters are of different kinds (small, capital, digit, other)."""
    kinds = ["a-z", "A-Z", "0-9", "+/_-"]
    return F.regexp_count(value, F.lit("|".join(f"(?<=[{a}])(?=[{b}])" for a in kinds for b in kinds if a != b)))


def features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the vector ``features`` to candidates."""
    value, before = F.col("value"), F.col("before")
    length = F.length(value)
    parts = F.filter(F.split(F.lower(value), "[^a-z]+"), lambda x: F.length(x) >= 4)
    covered = F.aggregate(F.filter(parts, lambda x: x.isin(dictionary)), F.lit(0), lambda a, x: a + F.length(x))
    measures = {
        "length": length,
        "changes": changes(value) / length,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / length,
        "capitals": F.regexp_count(value, F.lit("[A-Z]")) / length,
        "vowels": F.regexp_count(value, F.lit("[aeiouAEIOU]")) / length,
        "covered": covered / length,
        "signs": F.regexp_count(value, F.lit("[^A-Za-z0-9]")) / length,
        "named": before.rlike(f"(?i){NAMES}"),
        "assigned": before.rlike(ASSIGNED),
        "number": value.rlike(HARMLESS),
        "expression": expression(),
        "digest_named": before.rlike(DIGEST_NAMES),
        "in_address": before.rlike("(?:[/.@?&]|://\\S*)$"),
        "next_closes": F.col("after").rlike("^['\"]? ?[;,)}\\]]"),
        "sample_path": F.coalesce(F.col("path"), F.lit("")).rlike(SAMPLE_PATHS),
    }
    rows = found.withColumns({f"_{k}": v.cast("double") for k, v in measures.items()})
    return VectorAssembler(inputCols=[f"_{k}" for k in measures], outputCol="features").transform(rows).drop(*(f"_{k}" for k in measures))


def expression() -> Column:
    """Whether code stands where the value would: a call, a variable or a constant without quotes."""
    return ~F.col("before").rlike("['\"]$") & F.concat("value", "after").rlike(EXPRESSION)


def labelled(found: DataFrame) -> DataFrame:
    """Add ``label`` to candidates, for training: 1 for certain credentials, 0 for certain others, null for the rest.

    Certain are published formats, and quoted values of letters and digits without blanks that a credential's name is given.
    """
    value, before = F.col("value"), F.col("before")
    assigned = before.rlike(ASSIGNED)
    literal = assigned & before.rlike("['\"]$") & value.rlike(r"^(?=.*[A-Za-z])(?=.*[0-9])[^ \t-\r<>{}$]{6,}$")
    harmless = expression() | (~assigned & (value.rlike(HARMLESS) | before.rlike(DIGEST_NAMES)))
    return found.withColumn("label", F.when(value.rlike(PROVIDED) | literal, 1.0).when(harmless, 0.0))


def judged(found: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``probability`` and ``is_secret`` to candidates with ``features``, by a
    forest that learns from ``examples`` (features and label). With examples of one class only, all are as that class says; without any, none is a secret."""
    order = F.xxhash64("value", "before")
    classes = [examples.where(F.col("label") == x).orderBy(order).limit(TRAINING_ROWS) for x in (0.0, 1.0)]
    training = settled(classes[0].unionByName(classes[1]).select("features", "label").coalesce(1))
    labels = {r.label for r in training.select("label").distinct().collect()}
    if len(labels) < 2:
        return found.withColumns({"probability": F.lit(max(labels, default=0.0)), "is_secret": F.lit(max(labels, default=0.0) > 0)})
    model = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(training)
    scored = model.transform(found).withColumn("probability", vector_to_array("probability")[1])
    return scored.withColumn("is_secret", F.col("probability") >= 0.5).drop("rawPrediction", "prediction")


def secrets(texts: DataFrame, key: str, path: str) -> DataFrame:
    """All candidates of all texts with ``probability`` and ``is_secret``. The forest decides; only keys in published formats are secrets in any case."""
    found = settled(candidates(texts, key, path))
    rows = features(labelled(found), common_words(texts))
    rows = judged(rows, rows.where("label IS NOT NULL"))
    return rows.withColumn("is_secret", F.col("is_secret") | F.col("value").rlike(PROVIDED)).drop("features", "label")


def without_secrets(texts: DataFrame, key: str, path: str) -> DataFrame:
    """The same rows, with every secret in ``text`` replaced by ``REDACTED``, wherever it stands as a word of its own."""
    longest_first = F.array_sort(F.collect_set("value"), lambda a, b: F.length(b) - F.length(a))
    found = secrets(texts, key, path).where("is_secret").groupBy("key").agg(longest_first.alias("values"))
    rows = texts.select(F.struct("*").alias("row"), F.col(key).alias("own"))
    rows = rows.join(found, F.col("own").eqNullSafe(F.col("key")), "left")

    def blotted(text: Column, value: Column) -> Column:
        quoted = F.replace(value, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
        return F.regexp_replace(text, F.concat(F.lit("(?<![A-Za-z0-9])\\Q"), quoted, F.lit("\\E(?![A-Za-z0-9])")), F.lit(REDACTED))

    clean = F.aggregate("values", F.col("row.text"), blotted)
    return rows.select(F.when(F.col("values").isNull(), F.col("row")).otherwise(F.col("row").withField("text", clean)).alias("row")).select("row.*")


def scan_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every credential candidate in ``documents`` and whether it is a secret.

    One row per candidate: doc_id, place (its word, from 0), length, the SHA-256
    of its value, probability and is_secret. Null and empty texts have none.
    Repeated rows are scanned each. The source is taken as the path.
    """
    found = secrets(documents(spark, tables), "doc_id", "source")
    return found.select(F.col("key").alias("doc_id"), "place", F.length("value").cast("long").alias("length"), F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")

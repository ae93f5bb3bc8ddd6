"""Entries and exits whose plates differ in at most one character.

Two texts of equal length that differ in one position are equal once the third
of the text that holds it is masked. So each plate is listed under three keys,
whatever its length; nearly equal plates meet on one of them, and the few others that
do are told apart by their characters. Time is part of the key, as in the exact pairing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwatch.config import DEFAULT_SEGMENT, Segment
from segwatch.operators.pairing import BUCKET_TRANSITS, transit_condition

# Cyrillic capitals and the Latin ones that they look like.
CYRILLIC, LATIN = "АВСЕНКМОРТХ", "ABCEHKMOPTX"
SMALL, CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_BREAK_SPACE, NO_BREAK_HYPHEN = " ", "‑"


def cleaned_plate(plate: Column) -> Column:
    """A plate as it reads: without blanks around it, in Latin capitals."""
    return F.translate(F.trim(plate, F.lit(f" \t{NO_BREAK_SPACE}")), SMALL + CYRILLIC + NO_BREAK_HYPHEN, CAPITAL + LATIN + "-")


def masked_keys(plate: Column) -> Column:
    """Three hashes, each of the length and of the characters outside one third of the plate."""
    length = F.char_length(plate)

    def masked(k: int) -> Column:
        start, end = (F.floor(length * n / 3).cast("int") for n in (k, k + 1))
        return F.xxhash64(F.lit(k), length, F.substring(plate, F.lit(1), start), F.substring(plate, end + 1, length))

    return F.array(*(masked(k) for k in range(3)))


def differing_positions(a: Column, b: Column) -> Column:
    """In how many positions two texts of equal length differ."""
    return F.size(F.filter(F.sequence(F.lit(1), F.char_length(a)), lambda k: F.substring(a, k, F.lit(1)) != F.substring(b, k, F.lit(1))))


def nearly_equal_pairs(entries: DataFrame, exits: DataFrame, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Pairs of an entry (plate_a, ts_ms_a, ...) and an exit (plate_b, ts_ms_b, ...) within
    the longest transit whose cleaned plates have equal length and differ in at
    most one position; ``differing`` says in how many. Empty plates have no pairs.

    Equal plates meet on every key; only the first one counts.
    """
    span = BUCKET_TRANSITS * segment.max_transit_ms

    def keyed(rows: DataFrame, side: str, *times: Column) -> DataFrame:
        clean = rows.withColumn(f"clean_{side}", cleaned_plate(F.col(f"plate_{side}"))).where(F.col(f"clean_{side}") != "")
        listed = clean.select("*", F.posexplode(masked_keys(F.col(f"clean_{side}"))).alias(f"at_{side}", "_key"))
        return listed.withColumn("_bucket", F.explode(F.array_distinct(F.array(*(F.floor(time / span) for time in times)))))

    entered, left = F.col("ts_ms_a"), F.col("ts_ms_b")
    met = keyed(entries, "a", entered).join(keyed(exits, "b", left, left - segment.max_transit_ms), ["_key", "_bucket"])
    equal = F.col("clean_a") == F.col("clean_b")
    same_length = F.char_length("clean_a") == F.char_length("clean_b")
    one = same_length & (differing_positions(F.col("clean_a"), F.col("clean_b")) == 1)
    near = (F.col("at_a") == F.col("at_b")) & F.when(equal, F.col("at_a") == 0).otherwise(one)
    found = met.where(transit_condition(segment, "ts_ms_a", "ts_ms_b") & near).withColumn("differing", F.when(equal, 0).otherwise(1))
    return found.select(*entries.columns, *exits.columns, "differing")

"""Assessment of pairs: speed, violation, excess and fine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwatch.config import DEFAULT_SEGMENT, Segment
from segwatch.functions.speed import assessed_columns, elapsed_hours
from segwatch.operators.decode import decode_detections
from segwatch.operators.pairing import pair_detections, pair_messages, sensor_side
from segwatch.schemas import PAIR_COLUMNS, VIOLATION_COLUMNS


def assess(pairs: DataFrame, segment: Segment = DEFAULT_SEGMENT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Assessed pairs: plate, ts_ms_a, ts_ms_b, avg_speed_kmh, violation,
    excess_kmh, fine_eur, detected_at, then the ``keep`` columns. Pairs without
    positive elapsed time are dropped."""
    cols = assessed_columns(segment)
    return pairs.where(elapsed_hours("ts_ms_a", "ts_ms_b") > 0).select(
        "plate", "ts_ms_a", "ts_ms_b", *[c.alias(n) for n, c in cols.items()], *keep
    )


def violations(assessed: DataFrame) -> DataFrame:
    """Flagged pairs without the flag column."""
    extra = [c for c in assessed.columns if c not in PAIR_COLUMNS]
    return assessed.where(F.col("violation")).select(*VIOLATION_COLUMNS, *extra)


def entries_and_exits(dets: DataFrame, segment: Segment = DEFAULT_SEGMENT, extra: tuple[str, ...] = ()):
    return (
        sensor_side(dets, segment.entry_sensor, "a", extra),
        sensor_side(dets, segment.exit_sensor, "b", extra),
    )


def assessed_pairs_from_detections(
    dets: DataFrame, segment: Segment = DEFAULT_SEGMENT, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Pair and assess a detections table. ``extra`` detection columns are
    carried through suffixed _a / _b (for example partition and offset)."""
    entries, exits = entries_and_exits(dets, segment, extra)
    keep = tuple(f"{c}_{s}" for s in ("a", "b") for c in extra)
    return assess(pair_detections(entries, exits, segment), segment, keep=keep)


def assessed_pairs_from_messages(
    messages: DataFrame, segment: Segment = DEFAULT_SEGMENT, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Detection topic -> assessed pairs, over the whole history.

    Decoding happens before any shuffle (or after spreading a coarse input by
    message id); copies are dropped inside the join's own partitioning, so the
    detections cross the network once."""
    decoded = decode_detections(messages, keep=("topic", "partition", "offset", "timestamp"))
    keep = tuple(f"{c}_{s}" for s in ("a", "b") for c in extra)
    return assess(pair_messages(decoded, segment, extra), segment, keep=keep)

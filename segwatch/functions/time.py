"""Zone-free time expressions over UTC epoch milliseconds.

Everything here depends only on the millisecond value, never on the session
time zone, so results are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Epoch milliseconds of 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999 UTC,
# the range of dates that event times may take.
MIN_EVENT_MS = -62_135_596_800_000
MAX_EVENT_MS = 253_402_300_799_999



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ms) -> Column:
    """Timestamp of a millisecond value; null outside years 1 to 9999."""
    ms = _col(ms)
    return F.when(ms.between(MIN_EVENT_MS, MAX_EVENT_MS), F.timestamp_millis(ms))


def to_millis(ts) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(_col(ts))


def utc_text(ms) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC, plus '.' and the milliseconds without
    trailing zeros when they are not zero ('2024-01-01 00:00:02.12')."""
    ms = _col(ms)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(ms.between(MIN_EVENT_MS, MAX_EVENT_MS), F.timestamp_add("MILLISECOND", ms, epoch).cast("string"))


def utc_day(ms) -> Column:
    """UTC calendar date of a millisecond value; null outside years 1 to 9999.
    (Safe wherever the optimizer chooses to evaluate it.)"""
    ms = _col(ms)
    return F.when(ms.between(MIN_EVENT_MS, MAX_EVENT_MS), F.date_from_unix_date(F.floor(ms / MS_PER_DAY).try_cast("int")))


def utc_hour_of_day(ms) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(_col(ms) / MS_PER_HOUR), F.lit(24)).cast("int")


def floor_to(ms, step_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``step_ms`` holding ``ms``."""
    return (F.floor(_col(ms) / step_ms) * step_ms).cast("long")

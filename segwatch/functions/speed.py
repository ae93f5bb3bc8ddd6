"""Speed, violation and fine rules of the segment, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from segwatch.config import DEFAULT_SEGMENT, FineBand, Segment
from segwatch.functions.time import MS_PER_HOUR, utc_text


def elapsed_hours(ts_ms_a, ts_ms_b) -> Column:
    """Transit time in hours, unrounded."""
    return (F.col(ts_ms_b) - F.col(ts_ms_a)).cast("double") / float(MS_PER_HOUR)


def average_speed(distance_km: float, hours: Column) -> Column:
    """Distance over time, rounded half up to one decimal; null for zero time."""
    return F.round(F.try_divide(F.lit(float(distance_km)), hours), 1)


def violation_flag(speed: Column, limit_kmh: float) -> Column:
    """The rounded speed is strictly above the limit."""
    return speed > F.lit(float(limit_kmh))


def excess_speed(speed: Column, limit_kmh: float) -> Column:
    """Speed minus limit to one decimal when above the limit, else 0.0."""
    return F.when(violation_flag(speed, limit_kmh), F.round(speed - F.lit(float(limit_kmh)), 1)).otherwise(
        F.lit(0.0)
    )


def fine_amount(excess: Column, bands: tuple[FineBand, ...]) -> Column:
    """Fine of the highest band whose lower bound is strictly below the excess; 0 if none."""
    expr = F.lit(0)
    for band in sorted(bands, key=lambda b: b.excess_above_kmh):
        expr = F.when(excess > F.lit(float(band.excess_above_kmh)), F.lit(int(band.fine_eur))).otherwise(expr)
    return expr.cast("int")


def assessed_columns(segment: Segment = DEFAULT_SEGMENT, ts_a: str = "ts_ms_a", ts_b: str = "ts_ms_b") -> dict:
    """The assessed-pair columns computed from the entry and exit times, in output order."""
    speed = average_speed(segment.distance_km, elapsed_hours(ts_a, ts_b))
    excess = excess_speed(speed, segment.limit_kmh)
    return {
        "avg_speed_kmh": speed,
        "violation": violation_flag(speed, segment.limit_kmh),
        "excess_kmh": excess,
        "fine_eur": fine_amount(excess, segment.fine_bands),
        "detected_at": utc_text(ts_a),
    }


def half_up_div(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to a whole number, in
    exact decimal arithmetic (whole arguments of up to 30 digits, positive denominator)."""
    x = F.abs(numerator).cast("decimal(32,0)") * 2 + denominator.cast("decimal(32,0)")
    y = (denominator.cast("decimal(32,0)") * 2).cast("decimal(33,0)")
    quotient = ((x - F.pmod(x, y)).cast("decimal(38,0)") / y.cast("decimal(38,0)")).cast("decimal(32,0)")
    return F.when(numerator < 0, -quotient).otherwise(quotient)


def compliance_pct(pairs: Column, violations: Column) -> Column:
    """(1 - violations / max(pairs, 1)) * 100, half up to one decimal, exactly."""
    p = F.greatest(pairs, F.lit(1))
    return half_up_div((p - violations) * 1000, p).cast("double") / 10.0


#: Sums take any speed beyond this as this one, so that no single message can stop a job.
SPEED_BOUND = 1e15


def tenths(speed: Column) -> Column:
    """A one-decimal speed as a whole number of tenths, as a decimal whose sums don't overflow."""
    bounded = F.least(F.greatest(speed, F.lit(-SPEED_BOUND)), F.lit(SPEED_BOUND))
    return F.round(bounded * 10.0).cast("decimal(18,0)")


def mean_of_tenths(sum_tenths: Column, count: Column) -> Column:
    """Mean of values given in tenths, half up to one decimal; 0.0 when there are none."""
    return F.when(count > 0, half_up_div(sum_tenths, count).cast("double") / 10.0).otherwise(F.lit(0.0))

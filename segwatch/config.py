"""Parameters of the enforced road segment and of the live jobs."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FineBand:
    """A fine applies when the rounded excess speed is strictly above ``excess_above_kmh``."""

    excess_above_kmh: float
    fine_eur: int


# Fixed tariff in euros by excess speed (km/h above the limit), lowest band first:
# above 0 -> 68, above 20 -> 90, above 30 -> 135, above 40 -> 400, above 50 -> 1500.
DEFAULT_FINE_BANDS = (
    FineBand(0.0, 68),
    FineBand(20.0, 90),
    FineBand(30.0, 135),
    FineBand(40.0, 400),
    FineBand(50.0, 1500),
)


@dataclass(frozen=True)
class Segment:
    """One enforced segment between an entry and an exit sensor.

    ``hot_plates`` lists plate texts known to be far more frequent than any
    other (the unreadable plate ``""``). Joins on plate split those keys into
    ``hot_plate_salts`` parts so that no single task holds all of their rows.
    """

    distance_km: float = 3.0
    limit_kmh: float = 110.0
    entry_sensor: str = "A"
    exit_sensor: str = "B"
    max_transit_ms: int = 30 * 60 * 1000
    fine_bands: tuple[FineBand, ...] = DEFAULT_FINE_BANDS
    hot_plates: tuple[str, ...] = ("",)
    hot_plate_salts: int = 16


@dataclass(frozen=True)
class StreamSettings:
    """Timing of the three live queries."""

    join_lateness: str = "15 minutes"
    window_size: str = "30 seconds"
    window_lateness: str = "1 minute"
    pairs_trigger: str = "5 seconds"
    violations_trigger: str = "5 seconds"
    windows_trigger: str = "15 seconds"
    topics: dict = field(
        default_factory=lambda: {
            "detections": "radar_events",
            "pairs": "all_vehicles",
            "violations": "violations",
            "windows": "traffic_stats",
        }
    )


DEFAULT_SEGMENT = Segment()

# Dashboard defaults: rows retained from each result topic, rows listed per
# table, rows in the short window list, and the compliance target in percent.
RETAINED_PAIRS = 500
RETAINED_VIOLATIONS = 500
RETAINED_WINDOW_UPDATES = 200
LISTED_ROWS = 20
SHORT_WINDOW_LIST = 8
COMPLIANCE_TARGET_PCT = 90.0

WINDOW_MS = 30 * 1000

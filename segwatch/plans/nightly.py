"""Jobs that extend stored tables: assessed pairs day by day, and penalty notices with their proof."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwatch.config import DEFAULT_SEGMENT, Segment
from segwatch.functions.time import utc_day
from segwatch.operators.decode import decode_detections, distinct_messages
from segwatch.operators.enforcement import assess
from segwatch.operators.matching import lifo_matches
from segwatch.operators.pairing import pair_detections
from segwatch.plans.detections import STANDARD_PLATE, paired_sensor_detections
from segwatch.schemas import PAIR_COLUMNS, VEHICLE
from segwatch.session import run_folder
from segwatch.sources.runs import RunTables
from segwatch.sources.tables import radar_messages

KNOWN = "plate string, radar_id string, ts_ms long, known_on date, event_day date"
PAIRS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in VEHICLE.fields) + ", added_on date"

#: Runs in which an archive is taken in.
BACKFILL_RUNS = 4


def message_day() -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_millis("timestamp") / 86_400_000).cast("int"))


class PairTable:
    """Assessed pairs that grow with each day's messages, however late these are.

    Beside the pairs, the table keeps every distinct detection and the day on
    which it was first known, by day of the event. A run looks up only the days
    around its new detections. Detections that are known already change nothing,
    so a day can be taken in again.
    """

    def __init__(self, spark: SparkSession, folder: str, segment: Segment = DEFAULT_SEGMENT):
        self.tables, self.segment = RunTables(spark, folder), segment

    def update(self, messages: DataFrame) -> None:
        """Take in the messages of one or more whole days. Earlier days must have been taken in before."""
        seen = paired_sensor_detections(decode_detections(messages), self.segment)
        seen = seen.groupBy("plate", "radar_id", "ts_ms").agg(F.min(message_day()).alias("known_on")).withColumn("event_day", utc_day("ts_ms"))
        stored = self.tables.read("detections", KNOWN)
        run = self.tables.start()
        new = run.add("detections", seen.join(stored, ["event_day", "plate", "radar_id", "ts_ms"], "left_anti").select(stored.columns), by=("event_day",))

        reach = self.segment.max_transit_ms
        touched = new.select(F.explode(F.array(*(utc_day(F.col("ts_ms") + step) for step in (-reach, 0, reach)))).alias("event_day")).distinct()
        days = [row["event_day"] for row in touched.where("event_day IS NOT NULL").collect()]  # a row for each day of events
        near = stored.where(F.col("event_day").isin(days)) if days else stored.limit(0)
        pairs = self._pairs(new, new).unionByName(self._pairs(new, near)).unionByName(self._pairs(near, new))
        run.add("pairs", pairs)
        run.commit()

    def _pairs(self, entries: DataFrame, exits: DataFrame) -> DataFrame:
        def side(rows: DataFrame, sensor: str, suffix: str) -> DataFrame:
            return rows.where(F.col("radar_id") == sensor).select("plate", F.col("ts_ms").alias(f"ts_ms_{suffix}"), F.col("known_on").alias(f"known_on_{suffix}"))

        met = pair_detections(side(entries, self.segment.entry_sensor, "a"), side(exits, self.segment.exit_sensor, "b"), self.segment)
        return assess(met.withColumn("added_on", F.greatest("known_on_a", "known_on_b")), self.segment, keep=("added_on",))

    def read(self) -> DataFrame:
        """The pairs: the columns of an assessed pair, and ``added_on``, the first day by whose end both detections were known."""
        return self.tables.read("pairs", PAIRS)


def nightly_pair_update(spark: SparkSession, base_dir: str, runs: int = BACKFILL_RUNS, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """A stored table of assessed pairs after the whole archive was taken in, oldest days first, in ``runs`` runs.

    Columns: those of an assessed pair, and added_on.
    """
    messages = radar_messages(spark, base_dir).select("topic", "partition", "offset", "timestamp", "value")
    table = PairTable(spark, run_folder(spark, "assessed-pairs"), segment)
    first, last = messages.agg(F.min(message_day()), F.max(message_day())).first()
    if first is not None:
        days = (last - first).days + 1
        cuts = [first + dt.timedelta(days * k // runs) for k in range(runs + 1)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                inside = (F.col("timestamp") >= midnight(start)) & (F.col("timestamp") < midnight(end))
                table.update(messages.where(inside))
    return table.read()


def midnight(day: dt.date) -> F.Column:
    """The start of a UTC day, whatever the session's time zone."""
    return F.timestamp_millis(F.lit((day - dt.date(1970, 1, 1)).days * 86_400_000))


NOTICE_COLUMNS = [*(c for c in PAIR_COLUMNS if c != "violation"), "entry_partition", "entry_offset", "exit_partition", "exit_offset", "issued"]


def notices_of(dets: DataFrame, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """One row per speeding trip, with the first message that reported each of its two detections.

    ``dets`` may hold copies of a message: they are one detection, and have the same first message.
    ``issued`` is false where no owner can be looked up, since the plate as sent is not in the standard form.
    """
    seen = paired_sensor_detections(dets, segment)

    def side(sensor: str, ts: str, name: str) -> DataFrame:
        # Grouped by what trips are joined on, so that no row moves again for the join.
        told = seen.where(F.col("radar_id") == sensor).groupBy("plate", F.col("ts_ms").alias(ts)).agg(F.min(F.struct("partition", "offset")).alias("m"))
        return told.select("plate", ts, F.col("m.partition").alias(f"{name}_partition"), F.col("m.offset").alias(f"{name}_offset"))

    entries, exits = side(segment.entry_sensor, "ts_ms_a", "entry"), side(segment.exit_sensor, "ts_ms_b", "exit")
    trips = assess(lifo_matches(entries.select("plate", "ts_ms_a"), exits.select("plate", "ts_ms_b"), segment.max_transit_ms), segment).where("violation")
    proven = trips.join(entries, ["plate", "ts_ms_a"]).join(exits, ["plate", "ts_ms_b"])
    return proven.withColumn("issued", F.col("plate").rlike(STANDARD_PLATE)).select(NOTICE_COLUMNS)


def write_notices(messages: DataFrame, folder: str, segment: Segment = DEFAULT_SEGMENT) -> RunTables:
    """Decide on all notices and store them: ``issued`` and ``set_aside`` trips, and
    the raw messages that prove them as ``evidence``, unchanged. All three
    become readable at once, so no notice is ever without its proof."""
    tables = RunTables(messages.sparkSession, folder)
    run = tables.start()
    notices = run.add("decided", notices_of(decode_detections(messages), segment))
    for name, chosen in (("issued", notices.where("issued")), ("set_aside", notices.where("NOT issued"))):
        run.add(name, chosen)
    named = [notices.select(F.col(f"{side}_partition").alias("partition"), F.col(f"{side}_offset").alias("offset")) for side in ("entry", "exit")]
    run.add("evidence", distinct_messages(messages.join(named[0].unionByName(named[1]).distinct(), ["partition", "offset"], "left_semi")))
    run.commit()
    return tables


def penalty_notices(spark: SparkSession, base_dir: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Penalty notices, one per speeding trip, stored with their proof; trips set aside have ``issued`` false.

    Columns: plate, ts_ms_a, ts_ms_b, avg_speed_kmh, excess_kmh, fine_eur, detected_at, entry_partition, entry_offset, exit_partition, exit_offset, issued.
    """
    tables = write_notices(radar_messages(spark, base_dir), run_folder(spark, "notices"), segment)
    kinds = {f.name: f.dataType.simpleString() for f in VEHICLE.fields}
    kinds |= {"entry_partition": "int", "entry_offset": "long", "exit_partition": "int", "exit_offset": "long", "issued": "boolean"}
    schema = ", ".join(f"{name} {kinds[name]}" for name in NOTICE_COLUMNS)
    return tables.read("issued", schema).unionByName(tables.read("set_aside", schema))

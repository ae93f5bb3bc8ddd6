"""Decoding of detection messages.

A detection message carries ``{"plate": ..., "radar_id": ..., "ts_ms": ...}``.
Members are matched by exact name; a plate given as a JSON number or boolean
keeps its JSON text; ``ts_ms`` must be a JSON integer within 64 bits. Messages
without a non-null plate carry no detection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segwatch.functions.time import event_time
from segwatch.schemas import DETECTION

MESSAGE_ID = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame, id_columns: list[str] = MESSAGE_ID) -> DataFrame:
    """One row per message id. An archive may hold the same message twice
    verbatim (same topic, partition and offset); a re-sent payload under a new
    offset is a different message and stays."""
    return messages.dropDuplicates(id_columns)


# JSON as the standard defines it: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column, schema: T.StructType) -> Column:
    """The members of a text that is one JSON object and nothing else, as a struct
    with the fields of ``schema``; null for any other text.

    If the only braces are the first and the last character, nothing can follow
    the object, and one plain parse is enough, unless a member isn't of its type.
    """
    flat = text.startswith("{") & (F.locate("{", text, 2) == 0) & (F.locate("}", text) == F.char_length(text))
    fields = T.StructType([*schema.fields, T.StructField("_failed", T.StringType())])
    parsed = F.from_json(text, fields, STRICT | {"columnNameOfCorruptRecord": "_failed"})
    quick = _members(F.filter(F.array(parsed), lambda x: x["_failed"].isNull()), schema)
    return F.coalesce(F.when(flat, quick), _members(_first_of_two(text, schema), schema))


def _members(found: Column, schema: T.StructType) -> Column:
    """The first struct of an array, with the fields of ``schema`` only."""
    return F.get(F.transform(found, lambda x: F.when(x.isNotNull(), F.struct(*(x[f.name].alias(f.name) for f in schema.fields)))), F.lit(0))


def _first_of_two(text: Column, schema: T.StructType) -> Column:
    """A parser stops at the end of the first value and ignores what follows. So
    the text is parsed as the first of two array elements, and must be exactly
    that. Gives an array with its struct, or null."""
    elements = T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.BooleanType())]))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":true}]')), elements, STRICT)
    return F.get(F.filter(F.array(parsed), lambda x: (F.size(x) == 2) & F.get(x, F.lit(1))["_end"]), F.lit(0))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else."""
    return F.get(_first_of_two(text, T.StructType()), F.lit(0)).isNotNull()


def parsed_payload(value_col: str = "value") -> Column:
    """The detection payload; null when the value is not a JSON object."""
    return json_object(F.col(value_col).cast("string"), DETECTION)


def _plate_as_sent(plate: Column, text: Column) -> Column:
    """The parser writes fractional numbers anew (1.50 as 1.5, 1e5 as 100000.0); such a plate gets its text from the message."""
    number = F.regexp_extract(text, r'"plate"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    rewritten = F.contains(plate, F.lit(".")) & (number.try_cast("double") == plate.try_cast("double"))
    return F.when(rewritten, number).otherwise(plate)


def decode_detections(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Decode, drop messages without a plate, add ``event_time``.

    Output: the ``keep`` columns, then plate, radar_id, ts_ms, event_time.
    ``event_time`` is null when ``ts_ms`` is null or outside years 1 to 9999.
    """
    # The payload is parsed once into a generated column: a filter on a plain
    # projection would be pushed back into the parse and parse every value twice.
    d = F.explode(F.array(parsed_payload())).alias("d")
    return (
        messages.select(*keep, F.col("value").alias("_value"), d)
        .where(F.col("d.plate").isNotNull())
        .select(
            *keep,
            _plate_as_sent(F.col("d.plate"), F.col("_value").cast("string")).alias("plate"),
            F.col("d.radar_id").alias("radar_id"),
            F.col("d.ts_ms").alias("ts_ms"),
            event_time("d.ts_ms").alias("event_time"),
        )
    )


def detections(messages: DataFrame) -> DataFrame:
    """The detections table of an archived topic: distinct messages, decoded.

    Decoding runs before the de-duplicating shuffle, so that only the small
    decoded columns cross the network, never the raw payloads.
    """
    decoded = decode_detections(messages, keep=("topic", "partition", "offset", "timestamp"))
    return distinct_messages(decoded).drop("topic")


def rejection_reason(messages: DataFrame, sensors: tuple[str, ...] = ("A", "B")) -> DataFrame:
    """Each message with the first reason it cannot be paired or counted, or null.

    Reasons, in order: empty (null or zero bytes), not_json (not a JSON
    object), no_plate, bad_sensor (radar_id not exactly A or B), bad_time
    (no usable event time).
    """
    # Parsed once into a generated column, so a filter on the reason is not
    # pushed back into the parse (see decode_detections).
    g = messages.withColumn("_g", F.explode(F.array(parsed_payload())))
    d = F.col("_g")
    reason = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty"))
        .when(d.isNull(), F.lit("not_json"))
        .when(d["plate"].isNull(), F.lit("no_plate"))
        .when(~F.coalesce(d["radar_id"].isin(*sensors), F.lit(False)), F.lit("bad_sensor"))
        .when(event_time(d["ts_ms"]).isNull(), F.lit("bad_time"))
    )
    return g.withColumn("reason", reason).drop("_g")

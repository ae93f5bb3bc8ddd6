"""Record schemas of the topics and result tables."""

from pyspark.sql import types as T

# Message as a topic reader delivers it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Payload of a detection message.
DETECTION = T.StructType(
    [
        T.StructField("plate", T.StringType()),
        T.StructField("radar_id", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

# Payload of an all_vehicles message.
VEHICLE = T.StructType(
    [
        T.StructField("plate", T.StringType()),
        T.StructField("ts_ms_a", T.LongType()),
        T.StructField("ts_ms_b", T.LongType()),
        T.StructField("avg_speed_kmh", T.DoubleType()),
        T.StructField("violation", T.BooleanType()),
        T.StructField("excess_kmh", T.DoubleType()),
        T.StructField("fine_eur", T.IntegerType()),
        T.StructField("detected_at", T.StringType()),
    ]
)

# Payload of a violations message: the vehicle payload without the flag.
VIOLATION = T.StructType([f for f in VEHICLE.fields if f.name != "violation"])

# Payload of a traffic_stats message.
WINDOW_COUNT = T.StructType(
    [
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("vehicles_at_a", T.LongType()),
    ]
)

PAIR_COLUMNS = [f.name for f in VEHICLE.fields]
VIOLATION_COLUMNS = [f.name for f in VIOLATION.fields]

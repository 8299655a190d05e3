"""Record types shared by every job.

The station record keeps its wire names and declared order; every job that
writes a station (JSON, views, log records) relies on this order.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 13 station fields, wire names in declared order, with their types.
STATION_FIELDS = [
    ("id", IntegerType()),
    ("latitude", StringType()),
    ("longitude", StringType()),
    ("name", StringType()),
    ("light", IntegerType()),
    ("number", StringType()),
    ("address", StringType()),
    ("activate", IntegerType()),
    ("no_available", IntegerType()),
    ("total_bases", IntegerType()),
    ("dock_bikes", IntegerType()),
    ("free_bases", IntegerType()),
    ("reservations_count", IntegerType()),
]

STATION_COLUMNS = [name for name, _ in STATION_FIELDS]
TEXT_FIELDS = [n for n, t in STATION_FIELDS if isinstance(t, StringType)]
INT_FIELDS = [n for n, t in STATION_FIELDS if isinstance(t, IntegerType)]

STATION = StructType([StructField(n, t, True) for n, t in STATION_FIELDS])

# Landed snapshot history: arrival order, record key and producer time, then the station.
SNAPSHOTS = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("key", IntegerType(), True),
        StructField("event_time", TimestampType(), True),
    ]
    + list(STATION.fields)
)

# Keyed snapshot log, with the columns a message-log source delivers.
LOG = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)

# One landed response of the station feed per poll.
FEED = StructType(
    [
        StructField("poll_seq", LongType(), True),
        StructField("event_time", TimestampType(), True),
        StructField("body", StringType(), True),
    ]
)

ENVELOPE_FIELDS = ["code", "description", "whoAmI", "version", "data"]

# Station records submitted by operators.
EDITS = StructType(
    [
        StructField("edit_id", LongType(), True),
        StructField("submitted_at", TimestampType(), True),
        StructField("submitted_by", StringType(), True),
        StructField("station", STATION, True),
    ]
)

# Requests for a station's current state.
LOOKUPS = StructType(
    [
        StructField("lookup_id", LongType(), True),
        StructField("asked_at", TimestampType(), True),
        StructField("station_id", IntegerType(), True),
        StructField("station_name", StringType(), True),
    ]
)

# When each reading was written to the snapshot history.
ARRIVALS = StructType([StructField("seq", LongType(), True), StructField("arrived_at", TimestampType(), True)])

# Columns of the current-station view (and of the snapshot history).
VIEW_COLUMNS = ["key", "seq", "event_time"] + STATION_COLUMNS

# Low-capacity alert value, with its mixed-case wire name for availability.
ALERT_VALUE_COLUMNS = [
    "id",
    "latitude",
    "longitude",
    "name",
    "dock_bikes",
    "free_bases",
    "availabilityPercentage",
]

KEY_LIST = ArrayType(IntegerType())

"""The report layout: one table drives the parser, the stored schema and the profile.

A raw report is one text line of 51 space-separated tokens. Tokens 10 and 31
are never read; tokens 3+4 and 22+23 each form one timestamp. The stored
message table nests the 47 fields in three structs of 22, 20 and 5 fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Field kinds: how a token is read.
INT = "int"            # signed base-10 32-bit integer
XINT = "xint"          # integer, or X (not playing) read as -1
DOUBLE = "double"      # decimal number
STRING = "string"      # kept exactly
STAMP = "stamp"        # date token dd/MM/yyyy + time token HH:mm:ss.SSS, UTC
PERIOD = "period"      # mm:ss.SSS, read as that time on 1970-01-01 UTC

SPARK_TYPES = {
    INT: T.IntegerType(),
    XINT: T.IntegerType(),
    DOUBLE: T.DoubleType(),
    STRING: T.StringType(),
    STAMP: T.TimestampType(),
    PERIOD: T.TimestampType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    token: int          # first token; a STAMP also reads token + 1
    kind: str
    struct: int         # 0, 1 or 2: which stored struct holds it


# The 47 report fields in token order (token, name, kind, struct).
FIELDS: tuple[Field, ...] = (
    Field("counter", 0, INT, 0),
    Field("msgType", 1, STRING, 0),
    Field("streamType", 2, STRING, 0),
    Field("mesDate", 3, STAMP, 0),
    Field("mesInterval", 5, PERIOD, 0),
    Field("mac", 6, STRING, 0),
    Field("streamAddr", 7, STRING, 0),
    Field("received", 8, INT, 0),
    Field("linkFaults", 9, INT, 0),
    Field("lostOverflow", 11, STRING, 0),
    Field("lost", 12, INT, 0),
    Field("restored", 13, INT, 0),
    Field("overflow", 14, INT, 0),
    Field("underflow", 15, INT, 0),
    Field("mdiDf", 16, INT, 0),
    Field("mdiMlr", 17, DOUBLE, 0),
    Field("plc", 18, STRING, 0),
    Field("regionId", 19, INT, 0),
    Field("serviceAccountNumber", 20, STRING, 0),
    Field("stbIp", 21, STRING, 0),
    Field("serverDate", 22, STAMP, 0),
    Field("spyVersion", 24, STRING, 0),
    Field("playerUrl", 25, STRING, 1),
    Field("contentType", 26, XINT, 1),
    Field("transportOuter", 27, XINT, 1),
    Field("transportInner", 28, XINT, 1),
    Field("channelId", 29, XINT, 1),
    Field("playSession", 30, XINT, 1),
    Field("scrambled", 32, INT, 1),
    Field("powerState", 33, INT, 1),
    Field("uptime", 34, INT, 1),
    Field("casType", 35, INT, 1),
    Field("casKeyTime", 36, INT, 1),
    Field("vidFrames", 37, INT, 1),
    Field("vidDecodeErrors", 38, INT, 1),
    Field("vidDataErrors", 39, INT, 1),
    Field("audFrames", 40, INT, 1),
    Field("audDataErrors", 41, INT, 1),
    Field("avTimeSkew", 42, INT, 1),
    Field("avPeriodSkew", 43, INT, 1),
    Field("bufUnderruns", 44, INT, 1),
    Field("bufOverruns", 45, INT, 1),
    Field("sdpObjectId", 46, INT, 2),
    Field("dvbLevelGood", 47, INT, 2),
    Field("dvbLevel", 48, INT, 2),
    Field("dvbFrequency", 49, INT, 2),
    Field("curBitrate", 50, INT, 2),
)

FIELD_NAMES: tuple[str, ...] = tuple(f.name for f in FIELDS)
FIELD_BY_NAME = {f.name: f for f in FIELDS}

# Lines need at least this many tokens; extra tokens are ignored.
MIN_TOKENS = 51
# Token that carries the buffer-underrun count, which marks a playback failure.
FAILURE_TOKEN = 44

# Names of the three stored structs.
STRUCT_NAMES = ("stbStructuredMessage0", "stbStructuredMessage1", "stbStructuredMessage2")

# The 14 k-means features, in vector order.
FEATURES: tuple[str, ...] = (
    "received", "linkFaults", "restored", "overflow", "underflow", "uptime",
    "vidDecodeErrors", "vidDataErrors", "avTimeSkew", "avPeriodSkew",
    "bufUnderruns", "bufOverruns", "dvbLevel", "curBitrate",
)
# The tokens those features come from, in the same order.
FEATURE_TOKENS: tuple[int, ...] = tuple(FIELD_BY_NAME[n].token for n in FEATURES)

# Categorical fields profiled by frequency.
CATEGORY_FIELDS = ("msgType", "streamType", "lostOverflow", "plc", "spyVersion")
# Attribute columns of the soft-membership model.
ATTRIBUTE_FIELDS = ("msgType", "streamType")

# Metrics whose unknown marker is a negative value: known when >= 0.
KNOWN_WHEN_NON_NEGATIVE = (
    "lost", "mdiDf", "mdiMlr", "regionId", "contentType", "transportOuter",
    "transportInner", "channelId", "playSession", "scrambled", "powerState",
    "sdpObjectId", "dvbLevelGood", "dvbLevel", "dvbFrequency",
)
# Metrics whose unknown marker is zero or below: known when > 0.
KNOWN_WHEN_POSITIVE = ("casType", "casKeyTime", "vidFrames", "audFrames")
# Metrics known only when another field is positive: metric -> guard field.
KNOWN_WHEN_OTHER_POSITIVE = {"audDataErrors": "audFrames"}

# The 20 profiled quality metrics, in profile order.
QUALITY_METRICS: tuple[str, ...] = (
    "lost", "mdiDf", "mdiMlr", "regionId", "contentType", "transportOuter",
    "transportInner", "channelId", "playSession", "scrambled", "powerState",
    "casType", "casKeyTime", "vidFrames", "audFrames", "audDataErrors",
    "sdpObjectId", "dvbLevelGood", "dvbLevel", "dvbFrequency",
)

# Metrics summarised without filtering: the message counter and the features.
DESCRIBED_METRICS: tuple[str, ...] = ("counter",) + FEATURES


def struct_type(index: int) -> T.StructType:
    """The stored struct `index` (0, 1 or 2) as a Spark type."""
    return T.StructType([
        T.StructField(f.name, SPARK_TYPES[f.kind], True) for f in FIELDS if f.struct == index
    ])


MESSAGE_SCHEMA = T.StructType([T.StructField(n, struct_type(i), True) for i, n in enumerate(STRUCT_NAMES)])

FLAT_SCHEMA = T.StructType([T.StructField(f.name, SPARK_TYPES[f.kind], True) for f in FIELDS])

# Raw stream records as a consumer receives them.
LINE_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition_id", T.IntegerType(), True),
    T.StructField("record_key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

DEVICE_MEMBERSHIP_SCHEMA = T.StructType([
    T.StructField("mac", T.StringType(), True),
    T.StructField("cluster", T.IntegerType(), True),
    T.StructField("pvod", T.DecimalType(11, 10), True),
])

ATTRIBUTE_MEMBERSHIP_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType(), True),
    T.StructField("columnName", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("pvod", T.DecimalType(11, 10), True),
])

MODEL_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("cluster", T.IntegerType(), True),
    T.StructField("center", T.ArrayType(T.DoubleType()), True),
    T.StructField("weight", T.DoubleType(), True),
])

CLUSTER_COUNT_SCHEMA = T.StructType([
    T.StructField("mac", T.StringType(), True),
    T.StructField("cluster", T.IntegerType(), True),
    T.StructField("count", T.LongType(), True),
])

"""Schemas shared by all jobs.

``TAG`` holds one tag value of any kind.  ``kind`` names the kind; the other
fields carry the value for that kind and stay null otherwise:

* ``b`` bool, ``n`` + ``unit`` number, ``s`` str / uri / symbol / ref id / time
  text / xstr value, ``dis`` ref display name (or xstr type), ``d`` date,
  ``ts`` + ``tz`` dateTime (``tz`` is a city name such as ``New_York``),
  ``lat`` / ``lng`` coord, ``raw`` the source text of list, dict and grid values.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Kind names as they appear in TAG.kind.
KINDS = (
    "marker", "na", "remove", "bool", "number", "str", "uri", "ref", "symbol",
    "date", "time", "dateTime", "coord", "xstr", "list", "dict", "grid",
)

# Kinds a history value may have.
HISTORY_KINDS = ("number", "bool", "str", "na")

TAG = StructType([
    StructField("kind", StringType()),
    StructField("b", BooleanType()),
    StructField("n", DoubleType()),
    StructField("unit", StringType()),
    StructField("s", StringType()),
    StructField("dis", StringType()),
    StructField("d", DateType()),
    StructField("ts", TimestampType()),
    StructField("tz", StringType()),
    StructField("lat", DecimalType(18, 12)),
    StructField("lng", DecimalType(18, 12)),
    StructField("raw", StringType()),
])

TAG_FIELDS = tuple(f.name for f in TAG.fields)

TAG_DDL = TAG.simpleString()

REC_TAGS = StructType([
    StructField("rec_id", StringType()),
    StructField("pos", LongType()),
    StructField("tag", StringType()),
    StructField("v", TAG),
])

HISTORY = StructType([
    StructField("id", StringType()),
    StructField("ts", TimestampType()),
    StructField("val_bool", BooleanType()),
    StructField("val_str", StringType()),
    StructField("val_num", DoubleType()),
    StructField("val_na", BooleanType()),
])

HISTORY_COLS = tuple(f.name for f in HISTORY.fields)

HIS_ARRIVALS = StructType([
    StructField("seq", LongType()),
    StructField("arrived_at", TimestampType()),
    *HISTORY.fields,
])

POINT_CMDS = StructType([
    StructField("seq", LongType()),
    StructField("id", StringType()),
    StructField("level", IntegerType()),
    StructField("val", TAG),
    StructField("who", StringType()),
    StructField("duration_s", DoubleType()),
    StructField("ts", TimestampType()),
])

HIS_WRITE_ROWS = StructType([
    StructField("seq", LongType()),
    StructField("batch_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("tz", StringType()),
    StructField("col", StringType()),
    StructField("v", TAG),
])

HIS_WRITE_IDS = StructType([
    StructField("batch_id", LongType()),
    StructField("pos", IntegerType()),
    StructField("id", StringType()),
])

REC_CHANGES = StructType([
    StructField("commit_id", LongType()),
    StructField("op", StringType()),
    StructField("rec_no", IntegerType()),
    StructField("rec_id", StringType()),
    StructField("mod", TimestampType()),
    StructField("tag", StringType()),
    StructField("v", TAG),
])

GRID_DOCS = StructType([
    StructField("doc_id", LongType()),
    StructField("fmt", StringType()),
    StructField("op", StringType()),
    StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])

SPEC_SLOTS = StructType([
    StructField("spec", StringType()),
    StructField("slot", StringType()),
    StructField("slot_kind", StringType()),
    StructField("required", BooleanType()),
    StructField("point_spec", StringType()),
])

TZ_NAMES = StructType([StructField("iana", StringType())])

# Tall tag rows with the TAG fields flattened, as the grid readers return them.
CELLS = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("row", IntegerType()),
        StructField("tag", StringType()),
    ]
    + list(TAG.fields)
)

VIOLATIONS = StructType([
    StructField("id", StringType()),
    StructField("msg", StringType()),
])

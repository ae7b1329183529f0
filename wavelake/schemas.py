"""Schemas of the measurement star, the message envelope, readings and cells."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MEASUREMENT_COLUMNS = [
    "measurement_id", "detector_id", "galaxy_id", "astrophysicist_id", "measurement_time",
    "amplitude_1", "amplitude_2", "amplitude_3", "mt_time",
]

AMPLITUDE = T.DecimalType(7, 4)

MEASUREMENTS = T.StructType([
    T.StructField("measurement_id", T.StringType()),
    T.StructField("detector_id", T.IntegerType()),
    T.StructField("galaxy_id", T.IntegerType()),
    T.StructField("astrophysicist_id", T.IntegerType()),
    T.StructField("measurement_time", T.LongType()),
    T.StructField("amplitude_1", AMPLITUDE),
    T.StructField("amplitude_2", AMPLITUDE),
    T.StructField("amplitude_3", AMPLITUDE),
    T.StructField("mt_time", T.LongType()),
])

DETECTORS = T.StructType([
    T.StructField("detector_id", T.IntegerType()),
    T.StructField("detector_name", T.StringType()),
    T.StructField("country", T.StringType()),
])
GALAXIES = T.StructType([
    T.StructField("galaxy_id", T.IntegerType()),
    T.StructField("galaxy_name", T.StringType()),
    T.StructField("galaxy_type", T.StringType()),
])
ASTROPHYSICISTS = T.StructType([
    T.StructField("astrophysicist_id", T.IntegerType()),
    T.StructField("astrophysicist_name", T.StringType()),
])

MASTER_COLUMNS = [
    "galaxy_name", "galaxy_type", "detector_name", "country", "astrophysicist_name",
    "measurement_id", "amplitude_1", "amplitude_2", "amplitude_3", "flag",
]

# A decoded stream measurement: amplitudes are doubles, as the senders print them.
STREAM_MEASUREMENT_COLUMNS = MEASUREMENT_COLUMNS[:8]
STREAM_MEASUREMENTS = T.StructType([
    T.StructField("measurement_id", T.StringType()),
    T.StructField("detector_id", T.IntegerType()),
    T.StructField("galaxy_id", T.IntegerType()),
    T.StructField("astrophysicist_id", T.IntegerType()),
    T.StructField("measurement_time", T.LongType()),
    T.StructField("amplitude_1", T.DoubleType()),
    T.StructField("amplitude_2", T.DoubleType()),
    T.StructField("amplitude_3", T.DoubleType()),
])

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])

# The message envelope every decoder takes, batch or streaming.
MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])
POSITION = ["topic", "partition", "offset"]

READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("detector_id", T.ByteType()),
    T.StructField("channel", T.ShortType()),
    T.StructField("galaxy_id", T.IntegerType()),
    T.StructField("sample_time", T.TimestampType()),
    T.StructField("raw", T.BinaryType()),
    T.StructField("site", T.StringType()),
    T.StructField("calibrated", T.BooleanType()),
    T.StructField("gain", T.FloatType()),
    T.StructField("amplitude", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("cell_ts", T.TimestampType()),
])
CELL_KEY = ["row_key", "family", "qualifier"]

SCHEMA_REGISTRY = T.StructType([
    T.StructField("schema_url", T.StringType()),
    T.StructField("schema_text", T.StringType()),
])


@dataclass(frozen=True)
class TableSpec:
    """A keyed table: its schema, primary-key columns and per-column defaults.

    ``defaults`` fill a column that a new row leaves unset; a column with no default
    becomes NULL.
    """

    schema: T.StructType
    keys: tuple[str, ...]
    defaults: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def values(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]

    def type_of(self, name: str) -> T.DataType:
        return self.schema[name].dataType


READINGS_SPEC = TableSpec(READINGS, ("reading_id",))
STREAM_MEASUREMENTS_SPEC = TableSpec(STREAM_MEASUREMENTS, ("measurement_id",))
CELLS_SPEC = TableSpec(CELLS, tuple(CELL_KEY))
KEYED_PAYLOAD_SPEC = TableSpec(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("payload", T.BinaryType())]),
    ("key",))
PAYLOAD_SPEC = TableSpec(T.StructType([T.StructField("payload", T.BinaryType())]), ("payload",))

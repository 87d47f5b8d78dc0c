"""Explicit schemas for the inputs and stored tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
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

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
MILLIMETRES = DecimalType(12, 3)
MILLIMETRE_SUM = DecimalType(22, 3)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by nullable ``columns``, in order."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


# Reference tables.
STATIONS = build_schema(id=STRING, nome=STRING)
POLLING_LIST = build_schema(id_stazione=STRING)
SENSORS = build_schema(id=LONG, provincia=STRING)

# History tables.
OBSERVATIONS = build_schema(
    numero=LONG, id_origine=STRING, ritardo=INT, data_rilevazione=TIMESTAMP
)
POSTS = build_schema(
    id=STRING,
    text=STRING,
    user_name=STRING,
    user_screen_name=STRING,
    hashtags=ArrayType(STRING),
    disagio=INT,
    created_at=TIMESTAMP,
)
POST_FLAGS = build_schema(id=STRING, created_at=TIMESTAMP, disagio=INT)
READINGS = build_schema(id_sensore=LONG, data_ora=TIMESTAMP, valore=MILLIMETRES)

# Raw inputs.
RESPONSES = build_schema(
    response_id=LONG,
    endpoint=STRING,
    poll_ts=TIMESTAMP,
    station_id=STRING,
    numero=LONG,
    id_origine=STRING,
    status=INT,
    body=STRING,
)
REQUESTS = build_schema(
    request_id=LONG, poll_ts=TIMESTAMP, numero=LONG, id_origine=STRING
)
STATUS_LINES = build_schema(line_id=LONG, received_at=TIMESTAMP, payload=STRING)
SENSOR_FEED = build_schema(
    download_ts=TIMESTAMP,
    idsensore=LONG,
    data=STRING,
    valore=MILLIMETRES,
    stato=STRING,
    idoperatore=INT,
)

# The hourly table and its component aggregates.
HOURLY_DELAY = build_schema(
    data_ora=TIMESTAMP, ritardo_medio=DOUBLE, somma_ritardi=LONG, num_treni=LONG
)
HOURLY_COMPLAINTS = build_schema(
    data_ora=TIMESTAMP, somma_disagio=LONG, media_disagio=DOUBLE, num_tweets=LONG
)
HOURLY = build_schema(
    HOURLY_DELAY,
    somma_disagio=LONG,
    media_disagio=DOUBLE,
    num_tweets=LONG,
    mm_pioggia=DOUBLE,
)

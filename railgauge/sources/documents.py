"""JSON Lines readers and writers for raw statuses and document store imports and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railgauge import schemas
from railgauge.functions.clock import hour_from_parts, hour_parts
from railgauge.functions.columns import flatten_key
from railgauge.sources.files import create_file_stream_reader

_HOUR_PARTS = ("year", "month", "day", "hour")

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_WRAPPED_TIMESTAMP_REGEX = r'\A\{\s*"\$date"\s*:\s*"([^"]*)"\s*\}\z'


def stream_status_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw status lines from text files as they arrive in ``folder``.

    ``received_at`` is the file's modification time, and ``line_id`` is always null.
    """
    lines_df = create_file_stream_reader(spark, files_per_batch).text(folder)
    return lines_df.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
    )


def write_posts(posts_df: DataFrame, folder: str) -> None:
    """Write posts to a new folder as JSON documents."""
    posts_df.select(schemas.POSTS.fieldNames()).write.json(
        folder, timestampFormat=_TIMESTAMP_FORMAT
    )


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read post documents. Missing fields are null and extra fields are ignored.

    ``created_at`` is an ISO 8601 string, optionally wrapped in ``{"$date": ...}`` as in document
    store dumps.
    """
    raw_types = {field.name: field.dataType for field in schemas.POSTS}
    raw_types["created_at"] = schemas.STRING
    posts_df = spark.read.json(path, schemas.build_schema(**raw_types), mode="FAILFAST")
    timestamp_str = F.regexp_replace("created_at", _WRAPPED_TIMESTAMP_REGEX, "$1")
    return posts_df.withColumn("created_at", timestamp_str.cast("timestamp"))


def write_hour_documents(hourly_df: DataFrame, folder: str) -> None:
    """Write an hourly table to a new folder as JSON, with ``data_ora``'s components as ``_id``."""
    hourly_df.select(hour_parts("data_ora").alias("_id"), "*").drop(
        "data_ora"
    ).write.json(folder)


def read_hour_documents(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read documents keyed by year, month, day and hour into a DataFrame with the given schema."""
    measures_schema = StructType(
        [field for field in schema if field.name != "data_ora"]
    )
    key_schema = schemas.build_schema(**dict.fromkeys(_HOUR_PARTS, schemas.INT))
    flat_df = flatten_key(
        spark.read.json(
            path, schemas.build_schema(measures_schema, _id=key_schema), mode="FAILFAST"
        )
    )
    return flat_df.withColumn("data_ora", hour_from_parts(*_HOUR_PARTS)).select(
        schema.fieldNames()
    )

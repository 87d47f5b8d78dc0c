"""CSV readers and writers for the weather downloads and the hourly export."""

from __future__ import annotations

import csv
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fnmatch import fnmatch
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from railgauge import schemas
from railgauge.sources.files import StoragePath, create_file_stream_reader

# The header of a weather download.
SENSOR_HEADER = ("IdSensore", "Data", "Valore", "Stato", "idOperatore")

# A download is a file or a folder of part files with a timestamp in its name: 20240131T110000.
_DOWNLOAD_TIMESTAMP_REGEX = r"(\d{8}T\d{6}(?:\.\d{6})?)[^/]*(?:/part-[^/]*)?\z"
_DOWNLOAD_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"

# Files that Spark leaves in an export folder after a completed or interrupted write.
_EXPORT_FILE_GLOBS = ("part-*.csv", "_SUCCESS", "_temporary", ".*.crc")

_EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm[:ss]"
_SENSOR_CSV_SCHEMA = StructType(schemas.SENSOR_FEED.fields[1:])

# Fail on a header mismatch instead of misreading the file's columns.
_HEADER_VALIDATION_OPTIONS = {"header": "true", "enforceSchema": "false", "escape": '"'}

# Quoted fields may contain line breaks. With a nullValue sentinel that matches no real value,
# only unquoted empty fields are read as null, while "" remains an empty string.
_QUOTED_FIELD_OPTIONS = {"multiLine": "true", "nullValue": uuid.uuid4().hex}


def read_sensor_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Read weather downloads, tagging each row with the timestamp in its download's name.

    Each path is a download or a folder of downloads. Columns are matched by header name, so their
    order may vary and extra columns are ignored. Values that cannot be parsed become null.
    """
    downloads = [
        download
        for path in paths
        for download in _list_data_paths(StoragePath.of(spark, path))
    ]
    paths_by_header = defaultdict(list)
    for download in downloads:
        if header := _read_header(download):
            paths_by_header[header].append(str(download))
    feed_dfs = [
        _to_sensor_feed(
            _read_csv_by_header(
                spark, files, header, _SENSOR_CSV_SCHEMA, _QUOTED_FIELD_OPTIONS
            )
        )
        for header, files in (paths_by_header or {SENSOR_HEADER: []}).items()
    ]
    return reduce(DataFrame.union, feed_dfs)


def stream_sensor_csv(
    spark: SparkSession, folder: str, header: Sequence[str] = SENSOR_HEADER
) -> DataFrame:
    """Stream weather downloads as they arrive in ``folder``.

    All files must have the given header. Each micro-batch reads all available files, so a download
    is never split across batches.
    """
    reader = create_file_stream_reader(spark).schema(
        _build_schema_from_header(header, _SENSOR_CSV_SCHEMA)
    )
    reader = reader.options(
        **_HEADER_VALIDATION_OPTIONS,
        **_QUOTED_FIELD_OPTIONS,
        recursiveFileLookup="true",
    )
    return _to_sensor_feed(reader.csv(folder))


def write_sensor_csv(feed_df: DataFrame, folder: str) -> None:
    """Append archived feed rows as CSV, partitioned by their original download, for replay."""
    output_df = feed_df.select(
        F.date_format("download_ts", _DOWNLOAD_TIMESTAMP_FORMAT).alias("download"),
        *[F.col(name.lower()).alias(name) for name in SENSOR_HEADER],
    )
    output_df.write.mode("append").partitionBy("download").csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_integrated_csv(
    hourly_df: DataFrame, folder: str, index: bool = False
) -> None:
    """Export the hourly table as time-ordered CSV with headers, overwriting any previous export.

    ``index`` adds an unnamed first column with a zero-based row index. Raises ``FileExistsError``
    if the folder contains anything other than a previous export.
    """
    for name in StoragePath.of(hourly_df.sparkSession, folder).names():
        if not any(fnmatch(name, pattern) for pattern in _EXPORT_FILE_GLOBS):
            raise FileExistsError(f"{folder} is not an export folder: it holds {name}")
    export_df = hourly_df.select(schemas.HOURLY.fieldNames())
    if index:
        # The unpartitioned window runs in one task, which is safe with only one row per hour.
        export_df = export_df.select(
            (F.row_number().over(Window.orderBy("data_ora")) - 1).alias(""), "*"
        )
    export_df.orderBy("data_ora").write.mode("overwrite").csv(
        folder, header=True, timestampFormat=_EXPORT_TIMESTAMP_FORMAT, emptyValue=""
    )


def read_integrated_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export of the hourly table by header name, with or without an index column."""
    header = _read_header(StoragePath.of(spark, path)) or schemas.HOURLY.fieldNames()
    # Spreadsheets and DataFrame libraries write counts as floats (3.0) if the column has nulls.
    lenient_schema = schemas.build_schema(
        **{
            field.name: (
                schemas.STRING if field.dataType == schemas.LONG else field.dataType
            )
            for field in schemas.HOURLY
        }
    )
    options = {"timestampFormat": _EXPORT_TIMESTAMP_FORMAT, "mode": "FAILFAST"}
    raw_df = _read_csv_by_header(spark, [path], header, lenient_schema, options)
    return raw_df.select(*[_convert_export_field(field) for field in schemas.HOURLY])


def _convert_export_field(field: StructField) -> Column:
    column = F.col(field.name)
    if field.dataType == schemas.LONG:
        return F.regexp_replace(column, r"\.0+\z", "").cast("bigint").alias(field.name)
    return column


def _to_sensor_feed(df: DataFrame) -> DataFrame:
    columns = _SENSOR_CSV_SCHEMA.fieldNames()
    path_suffix = F.substring_index("_metadata.file_path", "/", -2)
    with_metadata_df = df.select(
        *[F.col(column).alias(column) for column in columns],
        path_suffix.alias("name"),
        F.regexp_extract(path_suffix, _DOWNLOAD_TIMESTAMP_REGEX, 1).alias("stamp"),
    )
    missing_ts_error = F.raise_error(
        F.concat(F.lit("no time like 20240131T110000 in the name of "), "name")
    )
    download_ts = F.when(
        F.col("stamp") != "", F.to_timestamp("stamp", _DOWNLOAD_TIMESTAMP_FORMAT)
    )
    return with_metadata_df.select(
        download_ts.otherwise(missing_ts_error).alias("download_ts"), *columns
    )


def _read_csv_by_header(
    spark: SparkSession,
    paths: Sequence[str],
    header: Sequence[str],
    expected_schema: StructType,
    options: Mapping[str, str],
) -> DataFrame:
    reader = spark.read.schema(_build_schema_from_header(header, expected_schema))
    return reader.options(**_HEADER_VALIDATION_OPTIONS, **options).csv(list(paths))


def _build_schema_from_header(
    header: Sequence[str], expected_schema: StructType
) -> StructType:
    """Build a schema with the expected types in header order, as Spark matches only by position."""
    types_by_name = {field.name.lower(): field.dataType for field in expected_schema}
    if missing := types_by_name.keys() - {name.lower() for name in header}:
        raise ValueError(
            f"the header {','.join(header)} lacks {', '.join(sorted(missing))}"
        )
    return StructType(
        [
            StructField(name, types_by_name.get(name.lower(), schemas.STRING))
            for name in header
        ]
    )


def _list_data_paths(path: StoragePath) -> list[StoragePath]:
    if not path.exists():
        raise FileNotFoundError(str(path))
    return [path] if path.is_file() else [path / name for name in path.data_names()]


def _read_header(path: StoragePath) -> tuple[str, ...]:
    """Return the header of a file or of a folder's first non-empty part file, or () if none."""
    for file_path in _list_data_paths(path):
        if line := file_path.first_line():
            return tuple(next(csv.reader([line])))
    return ()

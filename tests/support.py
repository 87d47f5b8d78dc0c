"""Test helpers for building small inputs, injecting job failures and comparing results."""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railgauge.plans.catalog import get_equivalent_sql
from railgauge.schemas import TIMESTAMP
from railgauge.sources.archive import SCHEMAS

Rows = DataFrame | Iterable[tuple]


def jan_time(text: str) -> datetime:
    """Return a timestamp in January 2024, e.g. ``jan_time("08 09:30")``. The 8th is a Monday."""
    return datetime.fromisoformat(f"2024-01-{text}")


def jan_date(day: int) -> date:
    """Return a date in January 2024."""
    return date(2024, 1, day)


def mm(value: float) -> Decimal:
    """Convert rainfall in millimetres to its stored decimal representation."""
    return Decimal(f"{value:.3f}")


def make_arrow_table(
    schema: StructType | str, rows: Iterable[tuple], tz_aware: bool = True
) -> pa.Table:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(
        records, to_arrow_schema(struct, timestamp_utc=tz_aware)
    )


def append_archive_file(data_dir: Path, table: str, rows: Iterable[tuple]) -> None:
    """Append a Parquet file to an archive table. Timestamps are naive, as in the real archive."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table], rows, False),
        path / f"{uuid.uuid4().hex}.parquet",
    )


def write_archive(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for table, rows in tables.items():
        append_archive_file(data_dir, table, rows)
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL against the archive tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table, schema in SCHEMAS.items():
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            # Timestamps written by Spark are marked as UTC; the rest are naive but also in UTC.
            columns = ", ".join(
                (
                    f"{f.name}::TIMESTAMP AS {f.name}"
                    if f.dataType == TIMESTAMP
                    else f.name
                )
                for f in schema
            )
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT {columns} FROM '{files}'"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_reference_query(query_name: str, data_dir: str) -> list[tuple]:
    """Run the reference SQL for a named query and return its rows."""
    return run_sql(get_equivalent_sql(query_name), data_dir)[1]


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``DataFrame.explain`` as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Set Spark session config values within a block and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def stopped_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Simulate a crash just before the nth call to a method and assert that the job fails."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= call:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, inject_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for index, (actual_row, expected_row) in enumerate(zip(left, right)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"row {index} of {len(left)} is {actual_row}, expected {expected_row} of {len(right)}"
    extra_rows = left[len(right) :] + right[len(left) :]
    assert (
        not extra_rows
    ), f"{len(left)} rows, expected {len(right)}; one too many is {extra_rows[0]}"


def _sort_rows(rows: Rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted

"""Partition sizing based on the estimated in-memory size of rows.

Spark sizes partitions by compressed bytes. Narrow, repetitive rows are over 20x larger in memory,
so sorting or grouping a normally sized partition can require gigabytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_BYTES = 128 << 20

# Per-row and per-field overhead in a sort or hash table, excluding variable-length data.
_ROW_BYTES = 32
_FIELD_BYTES = 8
_VARIABLE_LENGTH_TYPES = ("string", "binary", "array", "map", "struct")

# Maximum factor by which a grouping partition may exceed its target size to avoid a shuffle sort.
_STRETCH = 8

# Approximate upper bound on the ratio of in-memory size to shuffle size for narrow, distinct rows.
_SHUFFLE_COMPRESSION = 16
_ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# A time slot is ten minutes, the interval between consecutive polls or readings.
_SLOT_SECONDS = 600
_SLOTS_PER_DAY = 144


def tasks_for(rows: DataFrame) -> int:
    """Estimate how many partitions of about `TASK_BYTES` are needed. Scans the input once."""
    (total_bytes,) = rows.agg(F.sum(_estimate_row_bytes(rows))).first()
    return estimate_partition_count(total_bytes)


def estimate_partition_count(size: int | None) -> int:
    """Return the number of partitions needed for ``size`` bytes of in-memory data."""
    return math.ceil(size / TASK_BYTES) if size else 1


def repartition_for_grouping(
    rows: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Repartition for a high-cardinality aggregation whose grouping columns include ``keys``.

    With nearly one group per row, map-side aggregation saves nothing and holds a whole file split
    in memory. Shuffle first instead, with a partition count based on the data size. Small inputs
    are returned unchanged. Scans the input once to estimate its size, unless ``tasks`` gives the
    number of partitions needed to hold it.
    """
    tasks = tasks or tasks_for(rows)
    if tasks == 1:
        return rows
    sc = rows.sparkSession.sparkContext
    # Each task holds its groups twice: as partial and as final aggregates.
    tasks *= 2
    # Above this partition count, the shuffle sorts each whole file split in memory.
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if tasks <= _STRETCH * bypass_threshold:
        tasks = min(tasks, bypass_threshold)
    return rows.repartition(max(tasks, sc.defaultParallelism), *keys)


@contextmanager
def small_shuffle_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the AQE advisory size so decompressed partitions fit in `TASK_BYTES`."""
    original_size = spark.conf.get(_ADVISORY_SIZE)
    size_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        original_size
    )
    spark.conf.set(_ADVISORY_SIZE, min(size_bytes, TASK_BYTES // _SHUFFLE_COMPRESSION))
    try:
        yield
    finally:
        spark.conf.set(_ADVISORY_SIZE, original_size)


def estimate_slot_bytes(rows: DataFrame, time: str) -> dict[int, int]:
    """Estimate the in-memory bytes per slot of the ``time`` column. Scans the input once.

    The collected result scales with the time range, not the row count.
    """
    return dict(
        rows.groupBy(_slot(time)).agg(F.sum(_estimate_row_bytes(rows))).collect()
    )


def repartition_by_time_slot(
    rows: DataFrame, time: str, slot_bytes: Mapping[int, int], max_bytes: float
) -> DataFrame:
    """Repartition in time order, with at most ``max_bytes`` per partition.

    ``slot_bytes`` comes from `estimate_slot_bytes`, so unlike range partitioning this needs no scan
    to find the boundaries. A day or slot that fits in one partition is never split. A larger slot
    is hash-distributed across several partitions, in no particular order.
    """
    assignments = _assign_slot_partitions(slot_bytes, max_bytes)
    lookup = rows.sparkSession.createDataFrame(
        assignments, "_slot bigint, _first int, _tasks int"
    )
    joined = rows.withColumn("_slot", _slot(time)).join(F.broadcast(lookup), "_slot")
    partition_id = F.col("_first") + F.pmod(F.hash(*rows.columns), "_tasks")
    num_partitions = max(first_id + count for _, first_id, count in assignments)
    with_partition_id = joined.select(*rows.columns, partition_id.alias("_task"))
    return with_partition_id.repartitionById(num_partitions, "_task").drop("_task")


def _assign_slot_partitions(
    slot_bytes: Mapping[int, int], max_bytes: float
) -> list[tuple[int, int, int]]:
    """Return a (slot, first partition ID, partition count) tuple for each slot."""
    assignments, partition_id, used_bytes = [], 0, 0
    for _, day_slots in groupby(
        sorted(slot_bytes), lambda slot: slot // _SLOTS_PER_DAY
    ):
        slots = list(day_slots)
        if (
            used_bytes
            and used_bytes + sum(slot_bytes[slot] for slot in slots) > max_bytes
        ):
            partition_id, used_bytes = partition_id + 1, 0
        for slot in slots:
            if used_bytes and used_bytes + slot_bytes[slot] > max_bytes:
                partition_id, used_bytes = partition_id + 1, 0
            count = math.ceil(slot_bytes[slot] / max_bytes)
            assignments.append((slot, partition_id, count))
            partition_id = partition_id + count - 1
            used_bytes = used_bytes + slot_bytes[slot]
    return assignments


def _slot(time: str) -> Column:
    return F.zeroifnull(
        F.floor(F.unix_seconds(F.col(time).cast("timestamp")) / _SLOT_SECONDS)
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    lengths = [
        F.zeroifnull(
            F.octet_length(rows[name].cast("binary" if dtype == "binary" else "string"))
        )
        for name, dtype in rows.dtypes
        if dtype.startswith(_VARIABLE_LENGTH_TYPES)
    ]
    return sum(
        lengths, F.lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns)).cast("long")
    )

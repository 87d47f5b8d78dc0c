"""Join a potentially skewed DataFrame to a per-key summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

_ALL_PARTITIONS = 1_000_000


def skew_join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``summary`` so that Spark can split hot keys in ``df`` across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. A side just grouped or joined on the same key reuses its partitioning, which sends
    all rows for a hot key to one task. Coalescing to more partitions than exist moves no data but
    discards the known output partitioning. This forces a separate shuffle of the summary, whose
    size statistics also let AQE switch to a broadcast join if the summary is small.
    """
    return df.join(summary.coalesce(_ALL_PARTITIONS), on, how)

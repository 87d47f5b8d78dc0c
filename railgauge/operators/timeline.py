"""Time-ordered operations that stay parallel when the data is skewed towards one train or sensor.

A window partitioned by key alone would send every row of a hot key to one task. Operations with a
bounded lookback split each key's history into time blocks instead. Unbounded operations run on
per-slot aggregates, so the row count per key is limited by the number of time slots.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railgauge.functions.clock import epoch_micros, floor_time, to_microseconds

# Block length as a multiple of the lookback. About one row in eight is shuffled twice.
_LOOKBACKS_PER_BLOCK = 8


def add_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that need at most ``lookback`` of history for each row's key.

    ``build_columns`` receives an unordered window partitioned by key and time block. Rows at the
    end of a block are replicated into the next, so every row has at least ``lookback`` of history.
    """
    return (
        df.withColumn("_block", F.explode(overlapping_blocks(time_col, lookback)))
        .withColumns(dict(build_columns(Window.partitionBy(*keys, "_block"))))
        .filter(F.col("_block") == time_block(time_col, lookback))
        .drop("_block")
    )


def time_block(time_col: str, lookback: timedelta) -> Column:
    """Return the start of the row's time block, in epoch microseconds."""
    return epoch_micros(floor_time(time_col, lookback * _LOOKBACKS_PER_BLOCK))


def overlapping_blocks(time_col: str, lookback: timedelta) -> Column:
    """Return an array of the row's block, plus the next block if it starts within ``lookback``."""
    current_block = time_block(time_col, lookback)
    next_block = current_block + to_microseconds(lookback * _LOOKBACKS_PER_BLOCK)
    overlaps_next = epoch_micros(time_col) + to_microseconds(lookback) >= next_block
    return F.when(overlaps_next, F.array(current_block, next_block)).otherwise(
        F.array(current_block)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each left row to the latest right row at or before it, within ``tolerance``.

    ``right`` must be unique by key and timestamp. Unmatched left rows are kept with nulls. The two
    sides are unioned and sorted by time, which avoids generating the row pairs of a range join.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    right_records = right.select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_answer")
    )
    left_keys = left.select(*keys, time_col).distinct()
    is_left_row = F.col("_answer").isNull()

    def forward_fill(block_window: WindowSpec) -> dict[str, Column]:
        running_window = block_window.orderBy(time_col, is_left_row).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return {"_latest": F.last("_answer", ignorenulls=True).over(running_window)}

    combined = right_records.unionByName(left_keys, allowMissingColumns=True)
    matched = add_lookback_columns(
        combined, keys, time_col, tolerance, forward_fill
    ).filter(is_left_row & (F.col("_latest")[time_col] >= F.col(time_col) - tolerance))
    lookup = matched.select(
        *keys, time_col, *[F.col("_latest")[name].alias(name) for name in value_cols]
    )
    return left.join(lookup, [*keys, time_col], "left")


def assign_session_ids(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
) -> DataFrame:
    """Add a ``session`` ID that increments when consecutive intervals are more than ``gap`` apart.

    Pass one interval per key and time slot of length ``gap``. A session boundary cannot fall within
    such a slot, so its rows can be pre-aggregated and the window only sorts the aggregates.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    is_new_session = F.col(start_col) > F.lag(end_col).over(window) + gap
    flagged = intervals.withColumn("_opens", is_new_session)
    return flagged.withColumn("session", F.count_if("_opens").over(window)).drop(
        "_opens"
    )

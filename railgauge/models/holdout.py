"""Time-based train/test split, so that a model is evaluated on dates after its training period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_OUT_DAYS = 7


def first_held_out_day(df: DataFrame, time_col: str, days: int = HELD_OUT_DAYS) -> date:
    """Return the start date of the holdout period, the last ``days`` calendar days of the data."""
    start_date = df.agg(F.date_sub(F.to_date(F.max(time_col)), days - 1)).first()[0]
    return start_date or date.max


def split_by_date(
    df: DataFrame, time_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those before ``cutoff`` and those on or after it."""
    return df.filter(F.col(time_col) < cutoff), df.filter(F.col(time_col) >= cutoff)

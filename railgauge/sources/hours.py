"""The set of hours affected by a change, used to select the data that a job must reprocess."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)
_SECONDS_PER_HOUR = 3600


@dataclass(frozen=True)
class HourSet:
    """A set of hourly buckets, represented as hours since the Unix epoch.

    Its size is bounded by the time range, not the data volume: at most 8,784 hours per year.
    """

    numbers: frozenset[int]

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> HourSet:
        """Collect the distinct hours in ``time_col``. A date maps to the first hour of its day."""
        hour_rows = df.selectExpr(_epoch_hour_sql(time_col)).distinct().collect()
        return cls(frozenset(hour for (hour,) in hour_rows if hour is not None))

    def __bool__(self) -> bool:
        return bool(self.numbers)

    def shifted(self, *offsets: int) -> HourSet:
        """Return the hours shifted by each offset; ``shifted(-1, 0, 1)`` adds adjacent hours."""
        return HourSet(
            frozenset(hour + offset for hour in self.numbers for offset in offsets)
        )

    def days(self) -> set[date]:
        """Return the distinct dates of these hours."""
        return {_EPOCH + timedelta(days=hour // 24) for hour in self.numbers}

    def contain(self, time_col: str) -> Column:
        """Build a filter for these hours. Its range bounds are pushed down to the Parquet scan."""
        if not self.numbers:
            return F.lit(False)
        start = F.timestamp_seconds(F.lit(min(self.numbers) * _SECONDS_PER_HOUR))
        end = F.timestamp_seconds(F.lit((max(self.numbers) + 1) * _SECONDS_PER_HOUR))
        # A SQL string sends the list to the JVM in one Py4J call; isin makes one call per value.
        in_hour_set = F.expr(
            f"{_epoch_hour_sql(time_col)} IN ({', '.join(map(str, sorted(self.numbers)))})"
        )
        return (F.col(time_col) >= start) & (F.col(time_col) < end) & in_hour_set


def _epoch_hour_sql(time_col: str) -> str:
    return f"floor(unix_seconds(timestamp(`{time_col}`)) / {_SECONDS_PER_HOUR})"

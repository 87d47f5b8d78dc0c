"""Statistical aggregates that return null on degenerate input instead of NaN or an error."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from railgauge.functions.columns import ColumnOrName


def has_variation(values: ColumnOrName) -> Column:
    """Check whether a group's values vary, using min and max to avoid variance rounding error."""
    return F.coalesce(F.min(values) < F.max(values), F.lit(False))


def pearson_corr(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate complete pairs to their Pearson correlation; null if either column is constant."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_variation(x) & has_variation(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )


def average_rank(window: WindowSpec) -> Column:
    """Rank rows within an ordered window, assigning tied rows the mean of their ranks."""
    return (F.rank().over(window) + F.count("*").over(window)) / 2

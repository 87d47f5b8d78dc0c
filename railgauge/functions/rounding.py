"""Rounding modes used for published metrics: half away from zero and half to even."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railgauge.functions.columns import ColumnOrName, as_column


def round_half_away(
    total: ColumnOrName, count: ColumnOrName, decimals: int = 0
) -> Column:
    """Round ``total / count`` to ``decimals`` places, with ties rounded away from zero.

    Integer or decimal arithmetic ensures that neither floating-point error nor partitioning can
    affect ties. Returns a bigint if ``decimals`` is 0 and a double otherwise. The result is null
    if ``count`` is 0.
    """
    total = as_column(total)
    count = as_column(count)
    scale = 10**decimals
    scaled_abs = F.call_function(
        "div", F.abs(total) * (2 * scale) + count, F.nullifzero(count) * 2
    )
    scaled_value = scaled_abs * F.when(total < 0, -1).otherwise(1)
    return scaled_value / scale if decimals else scaled_value


def rounded_mean(values: ColumnOrName, decimals: int = 0) -> Column:
    """Aggregate non-null integers or decimals to their mean, rounded with `round_half_away`."""
    return round_half_away(F.sum(values), F.count(values), decimals)


def round_share_half_even(share: ColumnOrName, decimals: int = 2) -> Column:
    """Round a share between 0 and 1 using its exact binary value, with ties to even.

    For example, 1/8 rounds to 0.12 and 1/40 to 0.03. Spark's ``round`` and ``bround`` use a
    double's shortest decimal representation; only ``format_number`` uses the exact value.
    """
    return F.format_number(share, decimals).cast("double")

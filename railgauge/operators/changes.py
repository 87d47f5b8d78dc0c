"""Change detection between source and target rows, so that a merge writes only what changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_changed_rows(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the source rows that are new or differ from the target, using null-safe equality.

    Both inputs must have one row per key. ``change_kind`` is ``insert`` or ``update``, and the
    ``old`` struct holds the target row that an update replaces.
    """
    existing = target.select(*key_cols, F.struct(*source.columns).alias("old"))
    return (
        source.join(existing, list(key_cols), "left")
        .filter(~F.struct(*source.columns).eqNullSafe(F.col("old")))
        .select(
            *source.columns,
            "old",
            F.when(F.col("old").isNull(), "insert")
            .otherwise("update")
            .alias("change_kind"),
        )
    )

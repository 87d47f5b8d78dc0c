"""Correlation, lagged correlation and regression analysis of the hourly table's measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgauge.functions.clock import HOUR
from railgauge.functions.statistics import average_rank, pearson_corr, has_variation
from railgauge.operators.series import valid_rain

ColumnPairs = Sequence[tuple[str, str]]

CORRELATION_PAIRS = (
    ("ritardo_medio", "somma_disagio"),
    ("somma_ritardi", "somma_disagio"),
    ("mm_pioggia", "ritardo_medio"),
    ("mm_pioggia", "somma_disagio"),
)
LAGGED_PAIRS = (("somma_ritardi", "somma_disagio"), ("mm_pioggia", "ritardo_medio"))
COMPLAINT_PREDICTORS = ("somma_ritardi", "num_treni", "mm_pioggia")

# A correlation matrix with a smaller determinant is singular up to floating-point error.
_SINGULARITY_TOLERANCE = 1e-12


def compute_correlations(
    hourly: DataFrame, pairs: ColumnPairs = CORRELATION_PAIRS
) -> DataFrame:
    """Compute Pearson and Spearman correlations per measure pair, over hours with both values."""
    pair_keys = ["measure_x", "measure_y"]
    pair_window = Window.partitionBy(*pair_keys)
    ranked = (
        _explode_measure_pairs(hourly, pairs)
        .dropna(subset=["x", "y"])
        .withColumns(
            {
                f"rank_{col_name}": average_rank(pair_window.orderBy(col_name))
                for col_name in ("x", "y")
            }
        )
    )
    # Add a null placeholder row per pair so that pairs with no data still appear in the result.
    return (
        ranked.unionByName(
            _build_measure_pairs(hourly, pairs), allowMissingColumns=True
        )
        .groupBy(*pair_keys)
        .agg(
            F.count("x").alias("num_hours"),
            pearson_corr("x", "y").alias("pearson"),
            pearson_corr("rank_x", "rank_y").alias("spearman"),
        )
    )


def compute_lagged_correlation(
    hourly: DataFrame, pairs: ColumnPairs = LAGGED_PAIRS, max_lag: int = 6
) -> DataFrame:
    """Compute each pair's cross-correlation at lags of up to ``max_lag`` clock hours either way."""
    group_keys = ["measure_x", "measure_y", "lag_hours"]
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))
    # Each row emits x at its timestamp plus the lag, and y at its own timestamp. Grouping by
    # timestamp aligns them without a self-join, which would compute the hourly table twice.
    null_value = F.lit(None).cast("double")
    shifted_ts = F.col("data_ora") + F.lit(HOUR) * F.col("lag_hours")
    timestamped_values = F.array(
        F.struct(shifted_ts.alias("at"), "x", null_value.alias("y")),
        F.struct(F.col("data_ora").alias("at"), null_value.alias("x"), "y"),
    )
    aligned = (
        _explode_measure_pairs(hourly, pairs)
        .withColumn("lag_hours", lags)
        .select(*group_keys, F.inline(timestamped_values))
        .groupBy(*group_keys, "at")
        .agg(F.max("x").alias("x"), F.max("y").alias("y"))
        .dropna(subset=["x", "y"])
    )
    pair_lag_grid = _build_measure_pairs(hourly, pairs).withColumn("lag_hours", lags)
    return (
        aligned.unionByName(pair_lag_grid, allowMissingColumns=True)
        .withColumnsRenamed({"measure_x": "leader", "measure_y": "follower"})
        .groupBy("leader", "follower", "lag_hours")
        .agg(F.count("x").alias("num_hours"), pearson_corr("x", "y").alias("pearson"))
    )


def fit_complaints_regression(
    hourly: DataFrame, predictors: Sequence[str] = COMPLAINT_PREDICTORS
) -> DataFrame:
    """Fit an ordinary least squares regression of hourly complaints, returning one row per term.

    A single aggregation computes the correlations. The normal equations for the few standardized
    predictors are then solved by Cramer's rule. Coefficients are null if the determinant shows
    that there is no unique solution.
    """
    target = "somma_disagio"
    indices = range(len(predictors))
    complete_rows = hourly.withColumn("mm_pioggia", valid_rain()).dropna(
        subset=[target, *predictors]
    )
    moments = complete_rows.agg(
        F.count("*").alias("num_hours"),
        F.avg(target).alias("target_mean"),
        F.when(has_variation(target), F.stddev_pop(target))
        .otherwise(0.0)
        .alias("target_spread"),
        F.array(*[F.avg(name) for name in predictors]).alias("means"),
        F.array(*[F.stddev_pop(name) for name in predictors]).alias("spreads"),
        F.array(
            *[F.zeroifnull(pearson_corr(name, target)) for name in predictors]
        ).alias("fit"),
        F.array(
            [F.array([pearson_corr(a, b) for b in predictors]) for a in predictors]
        ).alias("matrix"),
    )
    corr_matrix = [[F.col("matrix")[i][j] for j in indices] for i in indices]
    target_corrs = [F.col("fit")[i] for i in indices]
    divisor = F.when(
        _determinant(corr_matrix) > _SINGULARITY_TOLERANCE, _determinant(corr_matrix)
    )
    solution = [
        _determinant([*corr_matrix[:i], target_corrs, *corr_matrix[i + 1 :]]) / divisor
        for i in indices
    ]
    solved = moments.withColumn("weights", F.array(*solution))

    weights = [F.col("weights")[i] for i in indices]
    slopes = [
        F.try_divide(weights[i] * F.col("target_spread"), F.col("spreads")[i])
        for i in indices
    ]
    intercept = F.col("target_mean") - sum(
        slopes[i] * F.col("means")[i] for i in indices
    )
    r_squared = F.when(
        F.col("target_spread") > 0, sum(weights[i] * target_corrs[i] for i in indices)
    )
    rows = [
        F.struct(F.lit(name).alias("term"), value.alias("coefficient"))
        for name, value in zip(
            ["intercept", *predictors], [intercept, *slopes], strict=True
        )
    ]
    return solved.select(
        F.inline(F.array(*rows)), "num_hours", r_squared.alias("r_squared")
    )


def _determinant(matrix: list[list[Column]]) -> Column:
    first, *rest = matrix
    if not rest:
        return first[0]
    return sum(
        (-1) ** j * value * _determinant([row[:j] + row[j + 1 :] for row in rest])
        for j, value in enumerate(first)
    )


def _explode_measure_pairs(hourly: DataFrame, pairs: ColumnPairs) -> DataFrame:
    """Return one row per hour and pair, with the measure names and their values ``x`` and ``y``."""
    values = {name: F.col(name).cast("double") for pair in pairs for name in pair}
    values["mm_pioggia"] = valid_rain()
    rows = [
        F.struct(
            *_measure_name_columns(x, y), values[x].alias("x"), values[y].alias("y")
        )
        for x, y in pairs
    ]
    return hourly.select("data_ora", F.inline(F.array(*rows)))


def _build_measure_pairs(hourly: DataFrame, pairs: ColumnPairs) -> DataFrame:
    return hourly.sparkSession.tvf.inline(
        F.array(*[F.struct(*_measure_name_columns(x, y)) for x, y in pairs])
    )


def _measure_name_columns(x: str, y: str) -> list[Column]:
    return [F.lit(x).alias("measure_x"), F.lit(y).alias("measure_y")]

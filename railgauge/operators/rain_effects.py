"""Effect of rainfall on delays per train, per origin station and across the network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.clock import TRAIN_CLOCK_OFFSET_HOURS, hour_bucket, shift_hours
from railgauge.functions.statistics import has_variation
from railgauge.operators.delays import compute_non_null_train_hourly_delay
from railgauge.operators.rain import hourly_rainfall, compute_sensor_rainfall
from railgauge.session import materialize

_WEATHER_TOTALS = ("wet_hours", "dry_hours", "wet_minutes", "dry_minutes")


def align_rain_to_train_hours(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return regional hourly rainfall shifted to align with the train timestamps.

    Hours made negative by sensor faults are dropped. The result is materialized so that Spark has
    accurate size statistics and broadcasts it in joins with the train-hours.
    """
    rain = hourly_rainfall(compute_sensor_rainfall(readings, sensors)).filter(
        F.col("mm_pioggia") >= 0
    )
    return materialize(
        rain.withColumn("data_ora", shift_hours("data_ora", -TRAIN_CLOCK_OFFSET_HOURS))
    )


def train_rain_sensitivity(observations: DataFrame, rain: DataFrame) -> DataFrame:
    """Compute each train's mean delay in the wet and dry hours from `align_rain_to_train_hours`."""
    return _compute_weather_totals(observations, rain, F.col("numero")).select(
        "numero",
        "wet_hours",
        "dry_hours",
        F.try_divide("wet_minutes", "wet_hours").alias("wet_delay"),
        F.try_divide("dry_minutes", "dry_hours").alias("dry_delay"),
    )


def bootstrap_rain_effect(
    observations: DataFrame, rain: DataFrame, num_resamples: int = 4000, seed: int = 0
) -> DataFrame:
    """Estimate the extra delay in wet hours, with a 95% block bootstrap confidence interval.

    Whole days are resampled because hours within a day share weather and incidents. Observations
    are aggregated once into four totals per day, which every resample reuses. Days are sampled
    with a seeded hash, so the result is deterministic across reruns and task retries.
    """
    daily_totals = _compute_weather_totals(
        observations, rain, F.to_date("data_ora").alias("data")
    )
    all_days = daily_totals.agg(
        F.sort_array(F.collect_list(F.struct("data", *_WEATHER_TOTALS)))
    ).scalar()
    # Draw 0 is the original sample (each day once), which gives the point estimate.
    is_original = F.col("draw") == 0
    random_index = F.pmod(F.xxhash64(F.lit(seed), "draw", "pick"), F.size("days")).cast(
        "int"
    )
    sampled_day = F.col("days")[
        F.when(is_original, F.col("pick")).otherwise(random_index)
    ]
    samples = (
        observations.sparkSession.range(num_resamples + 1)
        .select(F.col("id").alias("draw"), all_days.alias("days"))
        .select("*", F.posexplode("days").alias("pick", "day"))
        .groupBy("draw")
        .agg(*[F.sum(sampled_day[name]).alias(name) for name in _WEATHER_TOTALS])
    )
    extra_delay = F.try_divide("wet_minutes", "wet_hours") - F.try_divide(
        "dry_minutes", "dry_hours"
    )
    return samples.agg(
        *[
            F.zeroifnull(F.max(F.when(is_original, F.col(count_col)))).alias(count_col)
            for count_col in ("wet_hours", "dry_hours")
        ],
        F.max(F.when(is_original, extra_delay)).alias("extra_delay"),
        F.percentile(F.when(~is_original, extra_delay), 0.025).alias("ci_low"),
        F.percentile(F.when(~is_original, extra_delay), 0.975).alias("ci_high"),
    )


def fit_origin_rain_models(
    observations: DataFrame, rain: DataFrame, min_points: int = 30
) -> DataFrame:
    """Fit a least squares regression of hourly train delay on rainfall for each origin.

    ``rain`` is the output of `align_rain_to_train_hours`. The fit uses sums that are partially
    aggregated before the shuffle, so hub stations do not cause task skew.
    """
    hourly_delays = (
        observations.filter(
            F.col("id_origine").isNotNull() & F.col("ritardo").isNotNull()
        )
        .groupBy(
            "id_origine", "numero", hour_bucket("data_rilevazione").alias("data_ora")
        )
        .agg(F.avg("ritardo").alias("delay"))
    )
    can_fit = has_variation("mm_pioggia")
    return (
        hourly_delays.join(rain, "data_ora")
        .groupBy("id_origine")
        .agg(
            F.count("*").alias("points"),
            F.when(can_fit, F.regr_intercept("delay", "mm_pioggia")).alias("dry_delay"),
            F.when(can_fit, F.regr_slope("delay", "mm_pioggia")).alias(
                "minutes_per_mm"
            ),
        )
        .filter(F.col("points") >= min_points)
    )


def _compute_weather_totals(
    observations: DataFrame, rain: DataFrame, group_col: Column
) -> DataFrame:
    """Count wet and dry train-hours per group and sum their delays."""
    is_wet = F.col("mm_pioggia") > 0
    return (
        compute_non_null_train_hourly_delay(observations)
        .join(rain, "data_ora")
        .groupBy(group_col)
        .agg(
            F.count_if(is_wet).alias("wet_hours"),
            F.count_if(~is_wet).alias("dry_hours"),
            F.sum(F.when(is_wet, F.col("rit"))).alias("wet_minutes"),
            F.sum(F.when(~is_wet, F.col("rit"))).alias("dry_minutes"),
        )
    )

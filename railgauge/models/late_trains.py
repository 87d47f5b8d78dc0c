"""Predict the probability that a train is late on a day from its history, rainfall and day type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.clock import TRAIN_CLOCK_OFFSET_HOURS, day_type
from railgauge.models.logistic import fit_logistic, positive_probability
from railgauge.operators.punctuality import train_days
from railgauge.operators.rain import mean_rain_total, compute_valid_hourly_totals
from railgauge.session import materialize

# Weight, in days, of the network-average prior used to smooth per-train statistics. Short
# histories shrink toward the average, and unseen trains default to it.
_PRIOR_DAYS = 8

# Delays are capped here because larger values add no signal and may be feed errors.
_DELAY_CAP_MINUTES = 60

# Length of the rainfall window, measured from the start of a journey.
_JOURNEY_HOURS = 3

_FEATURE_COLUMNS = ("late_odds", "usual_severity", "rain", "is_saturday", "is_sunday")


def label_train_days(observations: DataFrame) -> DataFrame:
    """Return one sample per train-day with its label, delay severity and first observed hour."""
    clipped_max_delay = F.least(
        F.greatest("rit_max", F.lit(0)), F.lit(_DELAY_CAP_MINUTES)
    )
    return train_days(observations).select(
        "data",
        "numero",
        "is_late",
        F.log1p(clipped_max_delay).alias("severity"),
        F.hour("first_seen").alias("start_hour"),
    )


def compute_journey_rain(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Sum valid regional rainfall over the journey window for each date and start hour.

    Only same-date readings are used, so weather from later days never leaks into a score.
    """
    hourly_rain = (
        compute_valid_hourly_totals(readings, sensors)
        .groupBy("data_ora")
        .agg(mean_rain_total().alias("mm"))
    )
    latest_start = F.hour("data_ora") - TRAIN_CLOCK_OFFSET_HOURS
    start_hours = F.sequence(latest_start - (_JOURNEY_HOURS - 1), latest_start)
    return materialize(
        hourly_rain.withColumn("usual_hour", F.explode(start_hours))
        .groupBy(F.to_date("data_ora").alias("data"), "usual_hour")
        .agg(F.sum("mm").alias("journey_mm"))
    )


@dataclass(frozen=True)
class LateTrainModel:
    """Per-train statistics from the training period and a logistic regression that uses them."""

    records: DataFrame
    classifier: PipelineModel

    @classmethod
    def fit(cls, samples: DataFrame, rain: DataFrame) -> LateTrainModel:
        """Fit the model on the output of `label_train_days` and `compute_journey_rain`."""
        per_train_stats = materialize(
            samples.groupBy("numero").agg(
                F.count("*").alias("days"),
                F.count_if("is_late").alias("late_days"),
                F.sum("severity").alias("severity_sum"),
                F.mode("start_hour", deterministic=True).alias("usual_hour"),
            )
        )
        # Leave-one-out statistics avoid target leakage and match how a new day is scored.
        label = F.col("is_late").cast("int")
        leave_one_out = samples.join(per_train_stats, "numero").withColumns(
            {
                "label": label,
                "days": F.col("days") - 1,
                "late_days": F.col("late_days") - label,
                "severity_sum": F.col("severity_sum") - F.col("severity"),
            }
        )
        assembler = VectorAssembler(
            inputCols=list(_FEATURE_COLUMNS), outputCol="features"
        )
        default_inputs = dict.fromkeys(_FEATURE_COLUMNS, F.lit(0.0))
        return cls(
            per_train_stats,
            fit_logistic(
                _build_features(leave_one_out, per_train_stats, rain),
                default_inputs,
                assembler,
                0.001,
            ),
        )

    def score(self, train_days: DataFrame, rain: DataFrame) -> DataFrame:
        """Add ``late_probability`` to each row, using only its ``data`` and ``numero`` columns."""
        features = _build_features(
            train_days.join(self.records, "numero", "left"), self.records, rain
        )
        scored = self.classifier.transform(features)
        return scored.select(
            *train_days.columns, positive_probability().alias("late_probability")
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.records.write.parquet(f"{path}/records")
        self.classifier.save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LateTrainModel:
        """Load a saved model."""
        per_train_stats = spark.read.parquet(f"{path}/records")
        return cls(
            per_train_stats,
            PipelineModel.read().session(spark).load(f"{path}/classifier"),
        )


def _build_features(
    samples: DataFrame, per_train_stats: DataFrame, rain: DataFrame
) -> DataFrame:
    def smoothed_mean(sum_col: str) -> Column:
        # Laplace smoothing keeps the network-wide late rate strictly between 0 and 1.
        global_mean = (F.zeroifnull(F.sum(sum_col)) + 1) / (
            F.zeroifnull(F.sum("days")) + 2
        )
        prior = _PRIOR_DAYS * per_train_stats.agg(global_mean).scalar()
        return (F.zeroifnull(sum_col) + prior) / (F.zeroifnull("days") + _PRIOR_DAYS)

    late_rate = smoothed_mean("late_days")
    return samples.join(rain, ["data", "usual_hour"], "left").withColumns(
        {
            "late_odds": F.log(late_rate / (1 - late_rate)),
            "usual_severity": smoothed_mean("severity_sum"),
            "rain": F.log1p(F.coalesce("journey_mm", F.lit(0.0))),
            "is_saturday": (day_type("data") == "saturday").cast("double"),
            "is_sunday": (day_type("data") == "sunday").cast("double"),
        }
    )

"""Model queries. Predictive models are fit on all but the last week, saved, then score that week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.models import effects, profiles, topics
from railgauge.models.complaints import ComplaintClassifier, tokenize_masked_posts
from railgauge.models.holdout import first_held_out_day, split_by_date
from railgauge.models.late_trains import (
    LateTrainModel,
    compute_journey_rain,
    label_train_days,
)
from railgauge.models.next_hour import NextHourModel, build_forecast_samples
from railgauge.operators import rain_effects
from railgauge.session import materialize, new_scratch_path
from railgauge.sources.archive import Archive


def predict_late_trains(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the probability of each train being late on each day of the holdout week."""
    archive = Archive(spark, data_dir)
    samples = materialize(label_train_days(archive.observations))
    rain = compute_journey_rain(archive.readings, archive.sensors)
    training, holdout = split_by_date(
        samples, "data", first_held_out_day(samples, "data")
    )
    model = LateTrainModel.fit(training, rain)
    model.save(model_dir or new_scratch_path(spark, "model"))
    return model.score(holdout.select("data", "numero", "is_late"), rain)


def forecast_next_hour_delay(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return forecast and actual next-hour delays for each running train in the holdout week."""
    observations = Archive(spark, data_dir).observations
    holdout_start = first_held_out_day(observations, "data_rilevazione")
    training, holdout = split_by_date(
        materialize(build_forecast_samples(observations)), "data_ora", holdout_start
    )
    model = NextHourModel.fit(training)
    model.save(model_dir or new_scratch_path(spark, "model"))
    return model.score(holdout).drop("last_delay")


def classify_complaints(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score how likely each holdout post is to be a complaint, with complaint stems masked."""
    samples = materialize(tokenize_masked_posts(Archive(spark, data_dir).posts))
    training, holdout = split_by_date(
        samples, "created_at", first_held_out_day(samples, "created_at")
    )
    model = ComplaintClassifier.fit(training)
    model.save(model_dir or new_scratch_path(spark, "model"))
    return model.score(holdout).drop("words")


def cluster_train_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trains into four clusters by delay distribution."""
    return profiles.cluster_train_profiles(Archive(spark, data_dir).observations)


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring complaint topics and their share of each day's complaints."""
    return topics.summarize_complaint_topics(Archive(spark, data_dir).posts)


def train_and_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily delays into per-train and per-day effects."""
    return effects.fit_train_and_day_effects(Archive(spark, data_dir).observations)


def origin_rain_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the added minutes of delay per millimetre of rain for each origin station."""
    archive = Archive(spark, data_dir)
    rain = rain_effects.align_rain_to_train_hours(archive.readings, archive.sensors)
    return rain_effects.fit_origin_rain_models(archive.observations, rain)

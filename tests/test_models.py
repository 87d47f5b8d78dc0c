"""Tests comparing the models with simple baselines on holdout days, or with a brute-force fit."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from railgauge import schemas
from railgauge.functions.text import COMPLAINT_STEMS
from railgauge.models import effects, profiles, topics
from railgauge.models.complaints import ComplaintClassifier, tokenize_masked_posts
from railgauge.models.late_trains import LateTrainModel, compute_journey_rain
from railgauge.models.next_hour import NextHourModel, build_train_hour_states
from railgauge.operators.associations import fit_complaints_regression
from railgauge.plans import hourly, models
from railgauge.plans.catalog import get_equivalent_sql
from railgauge.sources import archive
from railgauge.sources.archive import Archive
from tests.awkward import START, awkward_tables
from tests.support import assert_rows_equal, run_sql, write_archive


def query_to_pandas(query, data_dir):
    columns, rows = run_sql(get_equivalent_sql(query), data_dir)
    return pd.DataFrame(rows, columns=columns)


def compute_roc_auc(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    mean_positive_rank = pd.Series(np.asarray(scores)).rank()[labels].mean()
    return (mean_positive_rank - (labels.sum() + 1) / 2) / (~labels).sum()


def test_late_train_model_beats_historical_late_rate_baseline(
    spark, sample_dir, tmp_path
):
    daily_delays = query_to_pandas("train_daily_delay", sample_dir)
    training_set = daily_delays[
        daily_delays["data"] <= daily_delays["data"].max() - timedelta(days=7)
    ]
    predictions_df = models.predict_late_trains(
        spark, sample_dir, str(tmp_path / "model")
    )
    result = predictions_df.toPandas()
    assert (
        len(result.merge(daily_delays))
        == len(result)
        == len(daily_delays) - len(training_set)
    )

    late_rates = training_set.groupby("numero")["is_late"].mean()
    baseline = result["numero"].map(late_rates).fillna(training_set["is_late"].mean())
    labels = result["is_late"]
    scores = result["late_probability"]
    assert scores.between(0, 1).all()
    assert compute_roc_auc(labels, scores) > compute_roc_auc(labels, baseline)
    assert ((scores - labels) ** 2).mean() < ((baseline - labels) ** 2).mean()

    source = Archive(spark, sample_dir)
    loaded_model = LateTrainModel.load(spark, str(tmp_path / "model"))
    rain_df = compute_journey_rain(source.readings, source.sensors)
    assert_rows_equal(
        loaded_model.score(predictions_df.drop("late_probability"), rain_df),
        predictions_df,
    )


def test_holdout_delays_do_not_leak_into_predictions(spark, tmp_path):
    def predict(holdout_delay):
        holdout_rows = [
            (n, None, holdout_delay, START + timedelta(days=20)) for n in (1, 2, 12345)
        ]
        tables = dict(awkward_tables())
        tables[archive.OBSERVATIONS] = tables[archive.OBSERVATIONS] + holdout_rows
        data_dir = write_archive(tmp_path / str(holdout_delay), tables)
        return (
            models.predict_late_trains(spark, data_dir)
            .drop("is_late")
            .dropna()
            .collect()
        )

    on_time_predictions = predict(None)
    assert len(on_time_predictions) == 3
    assert_rows_equal(predict(60), on_time_predictions)


def test_next_hour_model_beats_median_change_baseline(spark, sample_dir, tmp_path):
    hourly_delays = query_to_pandas("train_hourly_delay", sample_dir)
    holdout_start = hourly_delays["data_ora"].max().normalize() - timedelta(days=6)
    hourly_delays = hourly_delays.dropna()
    targets = hourly_delays.assign(
        data_ora=hourly_delays["data_ora"] - timedelta(hours=1),
        next_rit=hourly_delays["rit"],
    )
    samples = hourly_delays.merge(targets[["numero", "data_ora", "next_rit"]])
    training_set = samples[samples["data_ora"] < holdout_start]
    forecast_df = models.forecast_next_hour_delay(
        spark, sample_dir, str(tmp_path / "model")
    )
    result = forecast_df.toPandas()
    assert len(result.merge(samples)) == len(result) == len(samples) - len(training_set)

    baseline = result["rit"] + (training_set["next_rit"] - training_set["rit"]).median()
    abs_errors = [
        (prediction - result["next_rit"]).abs()
        for prediction in (result["predicted_rit"], baseline)
    ]
    assert abs_errors[0].mean(skipna=False) < 0.9 * abs_errors[1].mean()

    # The reloaded model must give the same forecast without any data after the sample's hour.
    hour = result["data_ora"].mode()[0].to_pydatetime()
    is_before_cutoff = F.col("data_rilevazione") < hour + timedelta(hours=1)
    states_df = build_train_hour_states(
        Archive(spark, sample_dir).observations.where(is_before_cutoff)
    )
    rescored = (
        NextHourModel.load(spark, str(tmp_path / "model")).score(states_df).toPandas()
    )
    expected = result[result["data_ora"] == hour]
    assert len(expected.merge(rescored)) == len(expected)


def test_classifier_detects_complaints_with_stems_masked(
    spark, frame, sample_dir, tmp_path
):
    def tokenize_without_stems(text):
        return {
            word
            for word in text.lower().split(" ")
            if not any(stem in word for stem in COMPLAINT_STEMS)
        }

    posts = query_to_pandas("distinct_posts", sample_dir)
    is_holdout = posts["created_at"] >= posts[
        "created_at"
    ].max().normalize() - timedelta(days=6)
    labels_by_word = defaultdict(list)
    for text, label in posts.loc[~is_holdout, ["text", "disagio"]].itertuples(
        index=False
    ):
        for word in tokenize_without_stems(text):
            labels_by_word[word].append(label)
    complaint_rates = {word: np.mean(labels) for word, labels in labels_by_word.items()}

    scored = models.classify_complaints(
        spark, sample_dir, str(tmp_path / "model")
    ).toPandas()
    result = scored.merge(posts[is_holdout])
    baseline = [
        np.mean(
            [
                complaint_rates[word]
                for word in tokenize_without_stems(text)
                if word in complaint_rates
            ]
            or 0.5
        )
        for text in result["text"]
    ]
    assert len(result) == len(scored) == is_holdout.sum()
    assert result["complaint_score"].between(0, 1).all()
    model_auc = compute_roc_auc(result["disagio"], result["complaint_score"])
    assert model_auc > compute_roc_auc(result["disagio"], baseline) - 0.01

    # Synthetic posts: the first two differ only in masked words, as do the last two.
    texts = ["treno FERMO in campagna", "treno in campagna, confermo", "", "guasto"]
    rows = [(str(n), text, None, None, [], 0, START) for n, text in enumerate(texts)]
    loaded_model = ComplaintClassifier.load(spark, str(tmp_path / "model"))
    predictions = (
        loaded_model.score(tokenize_masked_posts(frame(schemas.POSTS, rows)))
        .orderBy("id")
        .toPandas()
    )
    first_score, second_score, empty_score, masked_score = predictions[
        "complaint_score"
    ]
    assert first_score == second_score > empty_score == masked_score


def test_train_clusters_converge_and_beat_quartile_baseline(spark, sample_dir):
    result = models.cluster_train_profiles(spark, sample_dir).toPandas()
    result = result.sort_values(["share_none", "numero"])
    points = result[list(profiles.SHARE_COLUMNS)].to_numpy()
    cluster_ids = result["cluster_id"].to_numpy()
    assert set(cluster_ids) == {0, 1, 2, 3} and np.allclose(points.sum(axis=1), 1)

    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.99
    quartile_sse = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    )
    assert squared_distances[np.arange(len(points)), cluster_ids].sum() < quartile_sse


@pytest.mark.parametrize("delays", [[-1], [0, 4, 5], [0, 1, 9, 10]])
def test_few_distinct_profiles_get_one_cluster_each(frame, delays):
    rows = [
        (n, None, delay, START) for n, delay in enumerate([*delays, *[0] * 500, None])
    ]
    result = profiles.cluster_train_profiles(
        frame(schemas.OBSERVATIONS, rows)
    ).toPandas()
    distinct_profiles = result.drop(columns="numero").drop_duplicates()
    assert len(result) == len(rows) - 1
    assert (
        len(distinct_profiles)
        == distinct_profiles["cluster_id"].nunique()
        == len(delays)
    )


def test_topic_model_recovers_known_topics_and_daily_counts(frame):
    # Synthetic complaints: each has three words from one topic and one filler word.
    topic_keywords = [
        ["porta", "bloccata", "carrozza", "chiusa"],
        ["binario", "allagato", "pioggia", "acqua"],
        ["sciopero", "personale", "presidio", "sindacato"],
    ]
    daily_counts = [[60, 30, 10], [20, 5, 25]]
    rng = random.Random(4)
    rows = [("calm", "porta bloccata", None, None, [], 0, START)]
    for day, counts in enumerate(daily_counts):
        for keywords, count in zip(topic_keywords, counts):
            for _ in range(count):
                words = [
                    *rng.sample(keywords, 3),
                    rng.choice(["uffa", "ancora", "oggi"]),
                ]
                text = f"Trenord: ritardo della {' '.join(words)} #treni https://foto.example/1"
                rows.append(
                    (
                        str(len(rows)),
                        text,
                        None,
                        None,
                        [],
                        1,
                        START + timedelta(days=day),
                    )
                )
    result = topics.summarize_complaint_topics(
        frame(schemas.POSTS, rows + rows[:50]), topics=3
    ).collect()
    assert_rows_equal(
        [
            (day, sorted(label.split()), count, share)
            for day, _, label, count, share in result
        ],
        [
            (
                (START + timedelta(days=day)).date(),
                sorted(keywords),
                count,
                count / sum(counts),
            )
            for day, counts in enumerate(daily_counts)
            for keywords, count in zip(topic_keywords, counts)
        ],
    )


def test_default_topic_count_gives_high_purity_and_no_filler_keywords(frame):
    # Synthetic complaints: three words from one of 16 topics, a place name and shared filler words.
    rng = random.Random(7)
    letters = "abcdefghijklmnop"
    rows = []
    for post_id in range(1600):
        words = rng.sample(
            [f"tema{letters[post_id % 16]}{suffix}" for suffix in "wxyz"], 3
        )
        words += [
            *rng.sample(["poi", "treno", "ancora"], 2),
            f"borgo{rng.choice(letters[:8])}",
        ]
        rows.append((str(post_id), " ".join(words), None, None, [], 1, START))
    posts_df = frame(schemas.POSTS, rows)
    assigned_df = topics.assign_topics(topics.tokenize_complaints(posts_df), 16)
    counts_df = assigned_df.groupBy(
        "topic_id", assigned_df["id"].cast("int") % 16
    ).count()
    assert (
        sum(
            max_count
            for _, max_count in counts_df.groupBy("topic_id").max("count").collect()
        )
        >= 0.8 * 1600
    )
    keywords = " ".join(
        row.keywords for row in topics.summarize_complaint_topics(posts_df).collect()
    ).split()
    assert len(keywords) >= 40 and all(word.startswith("tema") for word in keywords)


def test_train_and_day_effects_have_zero_mean_residuals(frame):
    # Extend the edge-case data with a chain of trains overlapping by one day, and an isolated train.
    chain_rows = [
        (100 + n, None, 3 * n + day_offset, START + timedelta(days=6 + n + day_offset))
        for n in range(5)
        for day_offset in (0, 1)
    ]
    isolated_row = (200, None, 9, START.replace(year=2023))
    rows = [*awkward_tables()[archive.OBSERVATIONS], *chain_rows, isolated_row]
    result = effects.fit_train_and_day_effects(
        frame(schemas.OBSERVATIONS, rows)
    ).toPandas()

    observations = pd.DataFrame(
        [
            (str(n), str(time.date()), delay)
            for n, _, delay, time in rows
            if delay is not None
        ],
        columns=["train", "day", "residual"],
    )
    train_days = observations.groupby(["train", "day"], as_index=False).mean()
    effects_by_kind = {
        kind: group.set_index("label") for kind, group in result.groupby("kind")
    }
    for kind, group in effects_by_kind.items():
        train_days["residual"] -= train_days[kind].map(group["effect"])
        assert (
            group["train_days"].to_dict() == train_days[kind].value_counts().to_dict()
        )
    assert all(
        train_days.groupby(kind)["residual"].mean().abs().max() < 1e-5
        for kind in effects_by_kind
    )
    assert train_days["day"].map(
        effects_by_kind["day"]["effect"]
    ).mean() == pytest.approx(0, abs=1e-9)


def test_regression_matches_numpy_least_squares(spark, awkward_dir):
    samples = (
        query_to_pandas("integrated_hourly", awkward_dir)
        .dropna()
        .query("mm_pioggia >= 0")
    )
    terms = ["intercept", "somma_ritardi", "num_treni", "mm_pioggia"]
    design_matrix = samples.assign(intercept=1.0)[terms].to_numpy(float)
    target = samples["somma_disagio"]
    coefficients, (sse,), _, _ = np.linalg.lstsq(design_matrix, target)
    r_squared = float(1 - sse / ((target - target.mean()) ** 2).sum())
    assert_rows_equal(
        hourly.complaints_regression(spark, awkward_dir),
        [
            (term, float(value), len(samples), r_squared)
            for term, value in zip(terms, coefficients)
        ],
    )


@pytest.mark.parametrize(
    "hours, coefficients",
    [
        ([], [None] * 4),
        ([(1, 5, 0.1, 2), (4, 2, 0.7, 3), (9, 3, 0.2, 1)], [None] * 4),
        ([(n * n, n, 0.3, n) for n in range(9)], [None] * 4),
        ([(n * n, n, n / 10, n) for n in range(9)], [None] * 4),
        ([(n * n, n, 0.1 * 2**n, 3) for n in range(9)], [3.0, 0.0, 0.0, 0.0]),
    ],
    ids=[
        "no hours",
        "too few hours",
        "constant rain",
        "collinear",
        "constant complaints",
    ],
)
def test_degenerate_regression_returns_nulls(frame, hours, coefficients):
    schema = "somma_ritardi long, num_treni long, mm_pioggia double, somma_disagio long"
    result = fit_complaints_regression(frame(schema, hours)).drop("term").collect()
    assert result == [(value, len(hours), None) for value in coefficients]


@pytest.mark.parametrize(
    "query",
    [
        models.predict_late_trains,
        models.forecast_next_hour_delay,
        models.classify_complaints,
        models.cluster_train_profiles,
        models.complaint_topics,
        models.train_and_day_effects,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert_rows_equal(query(spark, empty_dir), [])

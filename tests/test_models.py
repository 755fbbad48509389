"""Test the models against exact solutions, holdout data and injected anomalies."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from gallerypulse.models.anomalies import kiosk_anomaly_scores
from gallerypulse.models.kiosk_types import cluster_kiosk_usage
from gallerypulse.models.scores import adjusted_exhibition_scores, predict_low_rating
from gallerypulse.models.traffic import forecast_hourly_ratings
from gallerypulse.settings import EXTRACT_HOLDOUT_START
from tests.builders import NOON, make_edge_case_tables, make_data_folder, payload
from tests.support import assert_same_rows, run_sql

MODELS = (
    adjusted_exhibition_scores,
    cluster_kiosk_usage,
    forecast_hourly_ratings,
    kiosk_anomaly_scores,
    predict_low_rating,
)
HOLDOUT = f"TIMESTAMPTZ '{EXTRACT_HOLDOUT_START}'"


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert model(spark, empty).collect() == []


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_adjusted_scores_match_closed_form_ridge_solution(request, session, awkward):
    ratings = run_sql(
        awkward,
        """SELECT exhibition_id, hour(time_at) AS hour, event_date::VARCHAR AS day, score
           FROM {{scored_ratings}}""",
    ).to_pandas()
    scores = ratings.pop("score")
    design = pd.get_dummies(ratings, columns=list(ratings), dtype=float)
    matrix = design.T @ design + 10 * np.eye(design.shape[1])
    effects = dict(
        zip(design, np.linalg.solve(matrix, design.T @ (scores - scores.mean())))
    )
    expected = [
        (
            exhibition,
            len(group),
            group.mean(),
            scores.mean() + effects[f"exhibition_id_{exhibition}"],
        )
        for exhibition, group in scores.groupby(ratings.exhibition_id)
    ]
    actual = sorted(
        adjusted_exhibition_scores(request.getfixturevalue(session), awkward).collect()
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-10)


@pytest.mark.parametrize(("size", "ratio"), [("sf0.01", 0.95), ("sf0.1", 0.6)])
def test_forecast_beats_flat_baseline_on_holdout(spark, samples, size, ratio):
    forecast = forecast_hourly_ratings(spark, str(samples / size)).toArrow().to_pandas()
    error = ((forecast.predicted - forecast.actual) ** 2).sum()
    baseline_error = ((forecast.baseline - forecast.actual) ** 2).sum()
    assert error < ratio * baseline_error
    assert np.isfinite(forecast.predicted).all() and forecast.predicted.min() >= 0


def test_models_are_robust_to_stuck_button_in_training_data(spark, samples, tmp_path):
    tables = {
        name: list(
            zip(
                *pq.read_table(samples / "sf0.01" / f"{name}.parquet")
                .to_pydict()
                .values()
            )
        )
        for name in ("exhibitions", "rating_kinds", "exhibition_ratings")
    }
    lowest_rating_id = next(
        kind for kind, score, _ in tables["rating_kinds"] if score == 0
    )
    tables["exhibition_ratings"] += [
        (-n, NOON, 1, lowest_rating_id) for n in range(1, 8_000)
    ]
    source = make_data_folder(tmp_path, **tables)
    error_exprs = (
        f"sum(pow({name} - actual, 2))" for name in ("predicted", "baseline")
    )
    error, baseline_error = (
        forecast_hourly_ratings(spark, source).selectExpr(*error_exprs).first()
    )
    assert error < 0.95 * baseline_error
    bias = (
        predict_low_rating(spark, source)
        .selectExpr("avg(p_low - int(is_low))")
        .first()[0]
    )
    assert abs(bias) < 0.04


def test_forecast_uses_history_older_than_a_year_with_optional_hourly_cap(
    spark, tmp_path
):
    start = NOON - timedelta(weeks=60)
    timestamps = [start + timedelta(hours=hour) for hour in range(3)] + [start] * 997
    ratings = [(row_id, ts, 1, 11) for row_id, ts in enumerate(timestamps)]
    source = make_data_folder(tmp_path, exhibition_ratings=ratings)
    for cap, weekly_total in ((25, 27), (None, 1_000)):
        forecast_df = forecast_hourly_ratings(spark, source, hour_ceiling=cap)
        assert forecast_df.selectExpr("sum(predicted)").first()[0] == pytest.approx(
            2 * weekly_total
        )


def test_low_rating_model_converges_to_optimum(spark, tmp_path):
    rng = random.Random(0)
    cells = [
        (site, day, hour)
        for site in range(3)
        for day in range(2)
        for hour in range(site + 1)
    ]
    sizes = np.array([rng.randrange(20, 90) for _ in cells])
    low_counts = np.array([rng.choice([0, 2, size - 1]) for size in sizes])
    ratings = []
    for i, (site, day, hour) in enumerate(cells):
        ts = EXTRACT_HOLDOUT_START + timedelta(days=day, hours=hour)
        ratings.append((i, ts, site, 12))
        for rating_id in [11] * low_counts[i] + [12] * (sizes - low_counts)[i]:
            ratings.append((-len(ratings), ts - timedelta(weeks=1), site, rating_id))
    source = make_data_folder(tmp_path, exhibition_ratings=ratings)
    predictions_df = predict_low_rating(spark, source, cell_ceiling=None)
    p_low = np.array([row.p_low for row in sorted(predictions_df.collect())])

    # At the optimum, each level's effect equals its residual sum divided by its prior precision.
    same_level = np.array(cells)[:, None] == np.array(cells)
    base_rate = (low_counts.sum() + 1) / (sizes.sum() + 2)
    effects = (same_level / [0.7, 16, 8]).sum(2) @ (low_counts - sizes * p_low)
    log_odds = np.log(base_rate / (1 - base_rate)) + effects
    np.testing.assert_allclose(np.log(p_low / (1 - p_low)), log_odds, atol=1e-3)


def test_forecast_reports_actual_and_baseline_for_every_hour(spark, awkward):
    expected = run_sql(
        awkward,
        f"""SELECT exhibition_id, hour_start,
                   count(*) FILTER (date_trunc('hour', time_at) = hour_start),
                   count(*) FILTER (time_at < {HOLDOUT}
                                    AND time_at >= {HOLDOUT} - INTERVAL 28 DAY) / 672
            FROM (SELECT exhibition_id, {HOLDOUT} + to_hours(unnest(range(336))) AS hour_start
                  FROM exhibitions)
            LEFT JOIN exhibition_ratings USING (exhibition_id) GROUP BY ALL""",
    )
    assert_same_rows(
        forecast_hourly_ratings(spark, awkward).drop("predicted"), expected
    )


def test_low_rating_model_beats_base_rate_on_holdout(spark, samples):
    source = str(samples / "sf0.01")
    sql = f"""SELECT avg((score <= 1)::INT) FILTER (time_at < {HOLDOUT}),
                     count_if(time_at >= {HOLDOUT})"""
    base_rate, holdout_count = (
        run_sql(source, sql + " FROM {{scored_ratings}}").to_pylist()[0].values()
    )
    predictions = predict_low_rating(spark, source).toArrow().to_pandas()
    loss, baseline_loss = (
        -np.log(np.where(predictions.is_low, p, 1 - p)).mean()
        for p in (predictions.p_low, base_rate)
    )
    assert len(predictions) == holdout_count
    assert loss < 0.9 * baseline_loss


def test_holdout_scores_and_counts_do_not_leak_into_predictions(
    spark, awkward, tmp_path
):
    tables = make_edge_case_tables(seed=1)
    tables["exhibition_ratings"] = [
        (
            (*row[:3], 13)
            if row[1] and row[1] >= EXTRACT_HOLDOUT_START and row[3] != 99
            else row
        )
        for row in tables["exhibition_ratings"]
    ] + [(-n, EXTRACT_HOLDOUT_START, 777 if n == 1 else 1, 13) for n in range(1, 200)]
    modified = make_data_folder(tmp_path, **tables)

    before, after = (
        forecast_hourly_ratings(spark, f).drop("actual") for f in (awkward, modified)
    )
    assert_same_rows(after, before)
    before, after = (
        predict_low_rating(spark, f).drop("is_low") for f in (awkward, modified)
    )
    assert_same_rows(after.where("exhibition_rating_id > 0"), before)
    assert after.where("p_low > 0 AND p_low < 1").count() == before.count() + 199


def test_models_handle_empty_training_set(spark, tmp_path):
    source = make_data_folder(
        tmp_path, exhibition_ratings=[(1, EXTRACT_HOLDOUT_START, 1, 13)]
    )
    assert predict_low_rating(spark, source).collect() == [(1, True, 0.5)]
    assert forecast_hourly_ratings(spark, source).select(
        "predicted"
    ).distinct().collect() == [(0,)]


def test_kiosks_are_assigned_to_nearest_centroid(spark, samples):
    source = str(samples / "sf0.01")
    received_messages = run_sql(
        source,
        """SELECT DISTINCT message_id, kiosk_key, hour(received_at) AS hour FROM kiosk_messages
           WHERE broker_error IS NULL""",
    ).to_pandas()
    counts = pd.crosstab(received_messages.kiosk_key, received_messages.hour)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    kiosks = cluster_kiosk_usage(spark, source).toArrow().to_pandas()
    kiosks = kiosks.set_index("kiosk_key").sort_index()
    centroids = profiles.groupby(kiosks.cluster_id).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)

    assert list(centroids.index) == [0, 1, 2]
    assert kiosks.messages.equals(counts.sum(axis=1))
    assert list(kiosks.peak_hour) == list(counts.idxmax(axis=1))
    assert list(kiosks.cluster_id) == list(distances.argmin(axis=1))
    np.testing.assert_allclose(kiosks.distance, distances.min(axis=1), atol=1e-4)


@pytest.mark.parametrize("hours", [[1, 1], [1, 1, 2], [1] * 40 + [2, 3]])
def test_cluster_count_is_limited_by_distinct_profiles(spark, tmp_path, hours):
    feed = [
        (n, f"k{n}", NOON.replace(hour=hour), None, None)
        for n, hour in enumerate(hours)
    ]
    kiosks = cluster_kiosk_usage(
        spark, make_data_folder(tmp_path, kiosk_messages=feed)
    ).collect()
    assert {row.cluster_id for row in kiosks} == set(range(len(set(hours))))
    assert [row.distance for row in kiosks] == pytest.approx([0] * len(hours))


def test_injected_faults_rank_highest_with_expected_signal(spark, tmp_path):
    # Inject each synthetic fault into a single kiosk-day among many normal ones.
    faults = {
        "rejected": lambda ts, val: b"junk",
        "repeats": lambda ts, val: payload(NOON),
        "late": lambda ts, val: payload(ts - timedelta(days=9), val=val),
        "ahead": lambda ts, val: payload(ts + timedelta(hours=1), val=val),
        "lowest_scores": lambda ts, val: payload(ts, val=0),
    }
    rng, feed = random.Random(0), []
    for kiosk in [*faults, "messages", *map(str, range(20))]:
        for day in range(5):
            for n in range(
                300 if (kiosk, day) == ("messages", 0) else rng.randrange(20, 30)
            ):
                ts, val = NOON + timedelta(days=day, seconds=n), rng.randrange(5)
                content = b"junk" if rng.random() < 0.05 else payload(ts, val=val)
                content = (
                    faults[kiosk](ts, val) if day == 0 and kiosk in faults else content
                )
                feed.append((len(feed), kiosk, ts, content, None))
    feed += [(-1, None, NOON, b"", None), (-2, "0", None, b"", None)]
    scores = kiosk_anomaly_scores(
        spark, make_data_folder(tmp_path, kiosk_messages=feed)
    ).collect()
    scores.sort(key=lambda row: row.anomaly_rank)

    assert [row.anomaly_rank for row in scores] == list(range(1, 26 * 5 + 1))
    assert all(row.main_signal == row.kiosk_key for row in scores[:6])
    assert scores[5].anomaly_score > 1.5 * scores[6].anomaly_score

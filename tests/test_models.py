"""Tests for model accuracy on holdout data and for the absence of data leakage."""

import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from costline.errors import ConvergenceWarning
from costline.models import fitting
from costline.models.breach_risk import score_breach_risk
from costline.models.curve_clusters import cluster_curves
from costline.models.daily_spend import forecast_daily_spend
from costline.models.final_overrun import forecast_final_overrun
from costline.models.fitting import held_out
from costline.models.spike_days import score_spike_days
from costline.operators.fact import build_fact
from costline.operators.stages import NUM_STAGES, overrun_curves
from costline.queries import estimates
from costline.schemas import ACTUAL_SPEND
from costline.sources.tables import InputTables
from costline.workspace import spool
from tests.builders import make_curves_df, reports, make_report_series


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return InputTables(spark, str(data_root / "sf0.1")).reports()


@pytest.fixture(scope="module")
def fact(raw):
    return spool(build_fact(raw))


@pytest.fixture(params=["ordinary", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.01" if request.param == "ordinary" else awkward_dir)


def roc_auc(labels, scores):
    is_positive = labels.astype(bool)
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    concordant_pairs = (
        scores.rank()[is_positive].sum() - num_positive * (num_positive + 1) / 2
    )
    return concordant_pairs / (num_positive * num_negative)


def replace_where(df, column, condition, value):
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def to_sorted_pandas(df, *keys):
    return df.toArrow().to_pandas().set_index(list(keys)).sort_index()


def test_spike_day_model_is_accurate_without_leakage(raw):
    scored = to_sorted_pandas(score_spike_days(raw), "report_id")
    holdout = scored[scored.is_test & scored.is_spike_day.notna()]
    assert roc_auc(holdout.is_spike_day, holdout.spike_probability) >= 0.9

    is_holdout_day = F.col("date").endswith("0") | F.col("date").endswith("5")
    flipped_df = replace_where(
        raw, "is_spike_day", is_holdout_day, ~F.col("is_spike_day")
    )
    rescored = to_sorted_pandas(score_spike_days(flipped_df), "report_id")
    np.testing.assert_allclose(
        rescored.spike_probability, scored.spike_probability, atol=1e-9
    )


def test_final_overrun_forecast_beats_baseline_without_leakage(fact):
    forecast = to_sorted_pandas(forecast_final_overrun(fact), "project_id")
    holdout = forecast[forecast.is_test]
    baseline = forecast[~forecast.is_test].final_overrun.median()
    mae = (holdout.predicted_overrun - holdout.final_overrun).abs().mean()
    assert mae < 0.9 * (baseline - holdout.final_overrun).abs().mean()

    is_holdout_future = held_out("project_start_date") & (F.col("days_elapsed") > 30)
    perturbed_df = replace_where(
        replace_where(fact, "overrun_pct", is_holdout_future, 0.25),
        ACTUAL_SPEND,
        is_holdout_future,
        1.0,
    )
    perturbed_forecast = to_sorted_pandas(
        forecast_final_overrun(perturbed_df), "project_id"
    )
    np.testing.assert_allclose(
        perturbed_forecast.predicted_overrun, forecast.predicted_overrun, atol=1e-9
    )


def test_breach_risk_model_is_accurate_without_leakage(fact):
    scored = to_sorted_pandas(score_breach_risk(fact), "project_id", "date")
    holdout = scored[scored.is_test & scored.turns_critical.notna()]
    assert roc_auc(holdout.turns_critical, holdout.breach_probability) >= 0.9

    truncated_df = fact.where(
        ~held_out("project_start_date") | (F.col("days_elapsed") <= 40)
    )
    rescored = to_sorted_pandas(score_breach_risk(truncated_df), "project_id", "date")
    expected = scored.loc[rescored.index]
    np.testing.assert_allclose(
        rescored.breach_probability, expected.breach_probability, atol=1e-9
    )


def test_breach_labels_use_two_week_horizon(spark):
    dates = [
        "2024-01-01",
        "2024-01-02",
        "2024-01-16",
        "2024-01-17",
        "2024-01-18",
        "2024-01-31",
    ]
    raw_df = reports(
        spark,
        make_report_series(
            "A", date=dates, actual=[100.0, 100.0, 150.0, 50.0, 100.0, 100.0]
        ),
    )
    scored = score_breach_risk(build_fact(raw_df)).collect()
    labels = {row.date.day: row.turns_critical for row in scored}
    assert labels == {1: False, 2: True, 17: False, 18: None, 31: None}


def test_daily_spend_forecast_beats_plan_without_leakage(raw):
    forecast = to_sorted_pandas(forecast_daily_spend(raw), "project_id", "date")
    total_abs_error = (forecast.forecast_usd - forecast.actual_usd).abs().sum()
    assert (
        total_abs_error
        < 0.95 * (forecast.planned_usd - forecast.actual_usd).abs().sum()
    )

    forecast_start = forecast.index.get_level_values("date").min().isoformat()
    perturbed_df = replace_where(
        raw, ACTUAL_SPEND, F.col("date") >= forecast_start, F.col(ACTUAL_SPEND) * 3
    )
    perturbed_forecast = to_sorted_pandas(
        forecast_daily_spend(perturbed_df), "project_id", "date"
    )
    np.testing.assert_allclose(
        perturbed_forecast.forecast_usd, forecast.forecast_usd, rtol=1e-9
    )


def test_daily_spend_forecast_requires_two_weeks_of_history(spark):
    amounts = [110.0] * 42
    raw_df = reports(
        spark,
        make_report_series("known", actual=amounts),
        make_report_series("new", actual=[None, *amounts[1:]]),
    )
    forecast = forecast_daily_spend(raw_df).collect()
    assert [row.project_id for row in forecast] == ["known"] * 28


def test_clusters_are_compact_and_converged(fact):
    curves_df = spool(overrun_curves(fact))
    projects = to_sorted_pandas(
        cluster_curves(curves_df).join(curves_df, "project_id"), "project_id"
    )
    points = np.stack(projects.curve)
    cluster_ids = projects.cluster_id.to_numpy()
    centroids = np.stack([points[cluster_ids == i].mean(axis=0) for i in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    np.testing.assert_allclose(
        projects.distance, distances[np.arange(len(points)), cluster_ids]
    )
    np.testing.assert_array_equal(
        projects.cluster_size, np.bincount(cluster_ids)[cluster_ids]
    )
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.97
    assert (projects.distance**2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert list(centroids[:, -1]) == sorted(centroids[:, -1])


@pytest.mark.parametrize("projects", [0, 1, 7])
def test_clustering_handles_fewer_distinct_curves_than_clusters(spark, projects):
    curves = np.array([[0.1] * 10, [0.2] * 10] * 4)[:projects]
    rows = cluster_curves(make_curves_df(spark, curves)).collect()
    assert [row.distance for row in rows] == pytest.approx([0] * projects)


def test_single_class_predicts_constant_probability(spark):
    scored = score_spike_days(
        reports(spark, make_report_series("A", actual=[100.0, None]))
    ).collect()
    assert [row.spike_probability for row in scored] == [0.25, 0.25]


def test_small_portfolio_forecasts_correlate_with_early_overruns(spark, data_root):
    forecasts = estimates.final_overrun_forecast(
        spark, str(data_root / "sf0.001")
    ).toPandas()
    assert forecasts.predicted_overrun.is_unique
    assert forecasts.predicted_overrun.corr(forecasts.early_overrun) > 0.5


def test_ridge_learns_slope_from_seven_samples(spark):
    df = spark.range(7)
    features = [F.col("id"), F.col("id") % 2, F.lit(1)]
    predictions_df = fitting.fit_predict_ridge(
        df, ["id"], features, F.col("id") * 2, "guess"
    ).orderBy("id")
    assert (np.diff([row.guess for row in predictions_df.collect()]) > 1).all()


def test_fit_warns_when_iteration_limit_is_reached(spark, monkeypatch):
    def fit_classifier():
        fitting.fit_predict_logistic(
            spark.range(40), ["id"], [F.col("id")], F.col("id") % 30 > 15, "p"
        )

    def fit_clusters():
        cluster_curves(
            make_curves_df(spark, np.random.default_rng(1).random((60, NUM_STAGES)))
        )

    with warnings.catch_warnings(action="error", category=ConvergenceWarning):
        fit_classifier()
        fit_clusters()
    monkeypatch.setattr(fitting, "SAFETY_ITERATIONS", 1)
    for fit in (fit_classifier, fit_clusters):
        with pytest.warns(ConvergenceWarning):
            fit()

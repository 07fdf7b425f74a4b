"""Tests comparing sketch-based estimates with exact results computed in pandas."""

import numpy as np
import pytest

from costline.operators import sketches
from costline.queries import estimates
from costline.schemas import ACTUAL_SPEND, PLANNED_SPEND
from costline.sources.tables import InputTables
from tests.comparison import get_expected_result


@pytest.fixture(params=["ordinary", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1" if request.param == "ordinary" else awkward_dir)


@pytest.fixture
def usable(data_dir):
    reports_pdf = get_expected_result("usable_reports", data_dir).to_pandas()
    return reports_pdf.assign(date=reports_pdf.date.astype(str))


def filter_to_period(reports_pdf, period):
    return (
        reports_pdf
        if period == "all"
        else reports_pdf[reports_pdf.date.str.startswith(period)]
    )


def test_median_rank_error_is_within_one_percent(spark, data_dir, usable):
    reports_by_project = dict(iter(usable.groupby("project_id")))
    rows = estimates.approx_project_medians(spark, data_dir).collect()
    assert len(rows) == 4 * len(reports_by_project)
    for row in rows:
        all_values = reports_by_project[row.project_id][row.column_name].to_numpy()
        values = all_values[~np.isnan(all_values)]
        assert (row.value_count, row.missing_count) == (
            len(values),
            len(all_values) - len(values),
        )
        if len(values):
            assert np.mean(values <= row.approx_median) >= 0.49
            assert np.mean(values >= row.approx_median) >= 0.49
        else:
            assert row.approx_median is None


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, usable):
    valid_pdf = usable[usable[ACTUAL_SPEND].notna() & (usable[PLANNED_SPEND] > 0)]
    valid_pdf = valid_pdf.assign(
        ratio=valid_pdf[ACTUAL_SPEND] / valid_pdf[PLANNED_SPEND]
    )
    ratios_by_period = {
        period: filter_to_period(valid_pdf, period).ratio
        for period in {"all", *valid_pdf.date.str[:7]}
    }
    rows = estimates.approx_spend_quantiles(spark, data_dir).collect()
    assert len(rows) == 4 * len(ratios_by_period)
    for row in rows:
        ratios = ratios_by_period[row.period]
        assert row.ratio_count == len(ratios)
        assert 100 * np.mean(ratios < row.approx_ratio) <= row.percentile + 0.5
        assert 100 * np.mean(ratios <= row.approx_ratio) >= row.percentile - 0.5


def assert_distinct_counts(rows, reports_pdf):
    assert {row.period for row in rows} == {
        "all",
        *reports_pdf.date.str[:4],
        *reports_pdf.date.str[:7],
    }
    for row in rows:
        period_pdf = filter_to_period(reports_pdf, row.period)
        project_days_pdf = period_pdf.drop_duplicates(["project_id", "date"])
        assert row.reports == len(period_pdf)
        assert row.approx_projects == pytest.approx(
            period_pdf.project_id.nunique(), rel=0.05, abs=2
        )
        assert row.approx_project_days == pytest.approx(
            len(project_days_pdf), rel=0.05, abs=2
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir, usable):
    assert_distinct_counts(
        estimates.approx_active_projects(spark, data_dir).collect(), usable
    )


def test_sketches_from_separate_batches_are_mergeable(spark, data_dir, usable):
    raw_df = InputTables(spark, data_dir).reports()
    is_early = raw_df.received_at < "2024-04-15"
    early_df, late_df = (
        sketches.build_monthly_sketches(raw_df.where(condition))
        for condition in (is_early, ~is_early)
    )
    assert_distinct_counts(
        sketches.estimate_active_projects(early_df.union(late_df)).collect(), usable
    )

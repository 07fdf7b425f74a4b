"""The master dataset: cleaned reports with running totals and timeline progress."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.config import DEFAULT_CLEANING, CleaningRules
from costline.functions.columns import reusable
from costline.functions.dates import days_spanned
from costline.functions.numeric import (
    MAX_AMOUNT,
    as_amount,
    exact,
    ratio,
    round_to,
    to_cents,
)
from costline.operators import cleaning
from costline.schemas import (
    ACTUAL_SPEND,
    INTAKE_KEY,
    PLANNED_SPEND,
    build_master_schema,
)
from costline.skew.oversized import compute_task_count
from costline.skew.panel import Panel
from costline.skew.running import MergeableAggregate

MISSING_ACTUAL = "missing_actual"
NEGATIVE_ACTUAL = "negative_actual"
OUT_OF_RANGE = "amount_out_of_range"
SPEND_REJECTION_REASONS = (MISSING_ACTUAL, NEGATIVE_ACTUAL, OUT_OF_RANGE)

# These can be recomputed from the same row, so they can be dropped before a copy or a sort.
ROW_DERIVED_COLUMNS = (
    "month",
    "week",
    "day_of_week",
    "is_weekend",
    "daily_spend_variance_usd",
    "days_elapsed",
    "project_duration_days",
    "pct_timeline_elapsed",
)

_RUNNING_TOTALS = {
    "cumulative_planned_usd": PLANNED_SPEND,
    "cumulative_actual_usd": ACTUAL_SPEND,
}


def add_running_totals(
    panel: Panel, overall: Mapping[str, MergeableAggregate] | None = None
) -> Panel:
    """Replace the source's cumulative values with exact running totals, rounded to cents.

    A report with a null amount gets a null total; the running total resumes after it.
    ``overall`` specifies project-level aggregates to compute in the same pass.
    """
    sums = {
        total: MergeableAggregate.sum(exact(daily))
        for total, daily in _RUNNING_TOTALS.items()
    }
    return panel.accumulate(sums, overall).with_columns(
        {
            total: F.when(F.col(daily).isNotNull(), to_cents(total))
            for total, daily in _RUNNING_TOTALS.items()
        }
    )


def _metadata_aggregates() -> dict[str, MergeableAggregate]:
    return {
        "project_start_date": MergeableAggregate.min("date"),
        "project_end_date": MergeableAggregate.max("date"),
        "total_planned_usd": MergeableAggregate.sum(exact(PLANNED_SPEND)),
    }


def _finalize_total_planned(rows: DataFrame) -> DataFrame:
    return rows.withColumn("total_planned_usd", as_amount("total_planned_usd"))


def project_metadata(reports: DataFrame) -> DataFrame:
    """Return each project's first and last report dates and its total planned spend."""
    aggregates = [
        agg.result.alias(name) for name, agg in _metadata_aggregates().items()
    ]
    return _finalize_total_planned(reports.groupBy("project_id").agg(*aggregates))


def attach_metadata(panel: Panel, metadata: DataFrame | None = None) -> Panel:
    """Add the project's start date, end date and total planned spend to each report.

    By default these are derived from the reports, so a project's last report is always at
    100% of its timeline. To measure against planned dates, pass ``metadata`` with
    the columns of :func:`project_metadata`.
    """
    if metadata is not None:
        return panel.join(metadata)
    aggregates = {name: agg.result for name, agg in _metadata_aggregates().items()}
    return panel.with_aggregates(aggregates).transform(_finalize_total_planned)


def add_timeline_progress(reports: DataFrame) -> DataFrame:
    """Add days elapsed, project duration and the fraction elapsed. The first day is day 1."""
    elapsed = days_spanned("project_start_date", "date")
    duration = days_spanned("project_start_date", "project_end_date")
    return reports.withColumns(
        {
            "days_elapsed": elapsed,
            "project_duration_days": duration,
            "pct_timeline_elapsed": round_to(ratio(elapsed, duration), 4),
        }
    )


def add_row_derived_columns(
    reports: DataFrame, key_columns: Sequence[str] = INTAKE_KEY
) -> DataFrame:
    """Restore the full master schema by recomputing ``ROW_DERIVED_COLUMNS``."""
    enriched = cleaning.add_derived_columns(add_timeline_progress(reports))
    return enriched.select(*build_master_schema(key_columns).names)


def enrich(panel: Panel, metadata: DataFrame | None = None) -> Panel:
    """Attach the project metadata and the timeline progress derived from it."""
    return attach_metadata(panel, metadata).transform(add_timeline_progress)


@reusable
def spend_flaw() -> Column:
    """Return a repaired report's reason from ``SPEND_REJECTION_REASONS``, or null if accepted."""
    return (
        F.when(F.col(ACTUAL_SPEND).isNull(), MISSING_ACTUAL)
        .when(F.col(ACTUAL_SPEND) < 0, NEGATIVE_ACTUAL)
        .when(
            F.greatest(F.col(ACTUAL_SPEND), F.abs(PLANNED_SPEND)) > MAX_AMOUNT,
            OUT_OF_RANGE,
        )
    )


def build_accepted_panel(
    reports: Panel, rules: CleaningRules = DEFAULT_CLEANING
) -> Panel:
    """Return the master dataset's rows, for measures that need no running totals or timeline.

    These are the cleaned reports whose spend is non-null, non-negative and within range.
    """
    return (
        cleaning.clean_panel(reports, rules)
        .where(spend_flaw().isNull())
        .drop(*_RUNNING_TOTALS)
    )


def add_totals_and_timeline(accepted: Panel) -> Panel:
    """Add the running totals and the observed timeline in one pass."""
    with_totals = add_running_totals(accepted, overall=_metadata_aggregates())
    return with_totals.transform(_finalize_total_planned).transform(
        add_timeline_progress
    )


def build_master_panel(
    reports: Panel, rules: CleaningRules = DEFAULT_CLEANING
) -> Panel:
    """Return :func:`build_accepted_panel` rows with running totals and the observed timeline."""
    accepted = cleaning.repair_amounts(reports, rules).where(spend_flaw().isNull())
    # Add row-level columns last to keep them out of windows and shuffles.
    return add_totals_and_timeline(accepted).transform(cleaning.describe_reports)


def build_master(
    raw: DataFrame,
    key_columns: Sequence[str] = INTAKE_KEY,
    rules: CleaningRules = DEFAULT_CLEANING,
) -> DataFrame:
    """Build the master dataset from raw reports. ``screening.quarantine`` lists rejected ones."""
    master = build_master_panel(cleaning.build_report_panel(raw, key_columns), rules)
    return master.rows.select(*build_master_schema(key_columns).names)


def sort_reports(
    reports: DataFrame, key_columns: Sequence[str] = INTAKE_KEY, row_count: int = 0
) -> DataFrame:
    """Sort by project and date. Only file output needs this; no calculation relies on row order.

    Pass ``row_count`` to scale the number of partitions with the input and avoid spills.
    """
    order = [F.asc_nulls_last(name) for name in ("project_id", "date", *key_columns)]
    num_partitions = compute_task_count(reports.sparkSession, row_count)
    if num_partitions == 1:
        return reports.orderBy(*order)
    return reports.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )

"""Reconcile reports against the catalogue and their own cumulative spend counters."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.functions.columns import explode_structs, named_struct
from costline.functions.dates import days_between, days_spanned
from costline.functions.numeric import zero_if_null, sum_amounts, round_to_cents
from costline.functions.text import tidy_label, tidy_region
from costline.operators.cleaning import usable_reports
from costline.operators.fact import project_days
from costline.operators.schedule import scheduled_projects
from costline.schemas import ACTUAL_SPEND

_COUNTER_TOLERANCE = Decimal("0.01")


def find_report_gaps(raw: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find ranges of planned days with no report, for projects with at least one report.

    Days after the latest report date across all projects are not due yet. Gaps are
    derived from consecutive reports, so no date spine is needed.
    """
    report_dates = usable_reports(raw).select("project_id", "date")
    max_report_date = report_dates.agg(F.max("date")).scalar()
    reported_days = (
        report_dates.distinct()
        .join(scheduled_projects(catalogue), "project_id")
        .withColumns(
            {
                "_last_due": F.least(F.date_sub("end_date", 1), max_report_date),
                "_is_first": F.lag("date").over(project_days()).isNull(),
                "_next_date": F.lead("date").over(project_days()),
            }
        )
    )
    gap_before_first_report = named_struct(
        gap_start=F.when(F.col("_is_first"), F.col("start_date")),
        gap_end=F.least(F.date_sub("date", 1), "_last_due"),
    )
    gap_after_report = named_struct(
        gap_start=F.greatest(F.date_add("date", 1), "start_date"),
        gap_end=F.least(F.date_sub("_next_date", 1), "_last_due"),
    )
    return (
        reported_days.select(
            "project_id", explode_structs(gap_before_first_report, gap_after_report)
        )
        .where(F.col("gap_start") <= F.col("gap_end"))
        .withColumn("gap_days", days_spanned("gap_start", "gap_end"))
    )


def find_counter_mismatches(raw: DataFrame) -> DataFrame:
    """Find days where the change in the cumulative counter differs from the reported spend.

    Only consecutive days with one report each can be compared. The finding is ``reset`` if
    the counter decreased, ``recoverable`` if it implies a missing amount, or else ``mismatch``.
    """
    single_report_days = (
        usable_reports(raw)
        .groupBy("project_id", "date")
        .agg(
            F.count("*").alias("_reports"),
            F.max("report_id").alias("report_id"),
            F.max(ACTUAL_SPEND).alias("reported_actual_usd"),
            F.max("cumulative_actual_usd").alias("_counter"),
        )
        .where(F.col("_reports") == 1)
        .withColumn("_counter", round_to_cents("_counter"))
    )
    is_consecutive = days_between(F.lag("date").over(project_days()), "date") == 1
    counter_delta = F.when(
        is_consecutive, F.col("_counter") - F.lag("_counter").over(project_days())
    )
    reported_amount = round_to_cents("reported_actual_usd")
    finding = (
        F.when(F.col("_step") < 0, "reset")
        .when(F.col("_step").isNotNull() & reported_amount.isNull(), "recoverable")
        .when(F.abs(reported_amount - F.col("_step")) > _COUNTER_TOLERANCE, "mismatch")
    )
    return (
        single_report_days.withColumn("_step", counter_delta)
        .select(
            "report_id",
            "project_id",
            "date",
            finding.alias("finding"),
            "reported_actual_usd",
            F.col("_step").cast("double").alias("counter_step_usd"),
        )
        .where(F.col("finding").isNotNull())
    )


def find_catalogue_mismatches(summary: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find projects missing from the summary or the catalogue, and attributes that differ."""
    attributes = ("client", "region", "fleet_size")
    normalized_catalogue = catalogue.withColumns(
        {"client": tidy_label("client"), "region": tidy_region("region")}
    )
    listed = F.col("listed")
    reported = F.col("reported")

    def nest_attributes(projects: DataFrame, name: str) -> DataFrame:
        return projects.select("project_id", F.struct(*attributes).alias(name))

    def build_finding(
        name: str,
        catalogue_value: Column | None = None,
        reported_value: Column | None = None,
    ) -> Column:
        return named_struct(
            finding=F.lit(name),
            catalogue_value=F.lit(catalogue_value).cast("string"),
            reported_value=F.lit(reported_value).cast("string"),
        )

    findings = F.array(
        F.when(listed.isNull(), build_finding("not_in_catalogue")),
        F.when(reported.isNull(), build_finding("no_reports")),
        *[
            F.when(
                listed[name] != reported[name],
                build_finding(name, listed[name], reported[name]),
            )
            for name in attributes
        ],
    )
    joined = nest_attributes(normalized_catalogue, "listed").join(
        nest_attributes(summary, "reported"), "project_id", "full"
    )
    return joined.select("project_id", F.inline(F.array_compact(findings)))


def suggest_project_id_repairs(raw: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find reported project ids that are missing from the catalogue and suggest corrections.

    Ids are matched exactly everywhere else, so a padded or lower-cased id is treated as a
    separate project and the real one loses that spend. ``candidates`` counts the catalogue
    ids that match after normalization; an id is suggested only if there is exactly one.
    """
    normalized_id = F.upper(tidy_label("project_id")).alias("_spelling")
    candidates = catalogue.groupBy(normalized_id).agg(
        F.count("*").alias("candidates"), F.min("project_id").alias("_candidate")
    )
    return (
        usable_reports(raw)
        .groupBy("project_id")
        .agg(
            F.count("*").alias("reports"),
            sum_amounts(ACTUAL_SPEND).alias("reported_usd"),
        )
        .join(catalogue, "project_id", "left_anti")
        .select("*", normalized_id)
        .join(candidates, "_spelling", "left")
        .select(
            "project_id",
            "reports",
            "reported_usd",
            zero_if_null("candidates").alias("candidates"),
            F.when(F.col("candidates") == 1, F.col("_candidate")).alias(
                "suggested_project_id"
            ),
        )
    )

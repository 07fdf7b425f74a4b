"""End-to-end pipeline from input CSV files to the dashboard tables."""

from collections.abc import Collection, Sequence
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.config import DEFAULT_BURN, DEFAULT_CLEANING, BurnRules, CleaningRules
from costline.errors import MissingInputError
from costline.operators import cleaning
from costline.plans.publish import export_star_schema, publish_master
from costline.plans.report import RunReport
from costline.schemas import FILE_LINE_KEY
from costline.sources import csv_drops
from costline.workspace import discarding_spools, spool

MASTER_PHASE = "master"
ALERT_PHASE = "alerts"
PHASES = (MASTER_PHASE, ALERT_PHASE)

REJECTED_LINES = "rejected_lines"


@discarding_spools()
def full_refresh(
    spark: SparkSession,
    csv_source: str | DataFrame | None,
    output_dir: str,
    phases: Collection[str] = PHASES,
    cleaning_rules: CleaningRules = DEFAULT_CLEANING,
    burn_rules: BurnRules = DEFAULT_BURN,
    file_format: str = "csv",
    date_formats: Sequence[str] = (),
    strict: bool = False,
    console: TextIO | None = None,
) -> RunReport:
    """Run one or both phases and report what was rejected, repaired and published.

    ``csv_source`` is the path to the CSV files or a DataFrame of their numbered lines. The
    alert phase does not need it because it reads the master dataset last published to
    ``output_dir``. A failed phase raises and leaves the previous output intact.
    ``date_formats`` lists patterns, such as ``dd/MM/yyyy``, to accept besides ``yyyy-MM-dd``.
    The report is returned and printed to ``console`` (stdout by default).
    """
    if unknown_phases := set(phases) - set(PHASES):
        raise ValueError(
            f"unknown phases {sorted(unknown_phases)}; choose from {PHASES}"
        )
    report = RunReport()
    if MASTER_PHASE in phases:
        if csv_source is None:
            raise MissingInputError("the master phase needs the dropped CSV files")
        lines_df = (
            csv_drops.read_lines(spark, csv_source)
            if isinstance(csv_source, str)
            else csv_source
        )
        parsed_df = spool(csv_drops.parse_lines(lines_df))
        report = _build_intake_report(parsed_df, date_formats) | publish_master(
            cleaning.normalize_date_formats(
                csv_drops.get_accepted_records(parsed_df), date_formats
            ),
            output_dir,
            FILE_LINE_KEY,
            cleaning_rules,
            file_format,
            set_aside={REJECTED_LINES: csv_drops.rejected_lines(parsed_df)},
            strict=strict,
        )
    if ALERT_PHASE in phases:
        report |= export_star_schema(spark, output_dir, burn_rules, file_format)
    print(report, file=console)
    return report


def _build_intake_report(
    parsed_df: DataFrame, date_formats: Sequence[str]
) -> RunReport:
    is_accepted = csv_drops.is_accepted()
    matched_format = cleaning.match_date_format(date_formats).pattern
    file_metrics = {
        ("files", "accepted"): F.bool_or("header_ok"),
        ("files", "rejected"): ~F.bool_or("header_ok"),
        ("lines", "accepted"): F.count_if(is_accepted),
        ("lines", "rejected"): F.count("reason"),
        **{
            ("dates", fmt): F.count_if(is_accepted & (matched_format == fmt))
            for fmt in date_formats
        },
    }
    agg_exprs = [
        metric.cast("long").alias(f"_{i}")
        for i, metric in enumerate(file_metrics.values())
    ]
    totals = parsed_df.groupBy("file_name").agg(*agg_exprs).groupBy().sum().first()
    return RunReport(
        {key: total or 0 for key, total in zip(file_metrics, totals, strict=True)}
    )

"""Clean raw reports so that they can be aggregated.

The order of the steps matters. Reports without a valid date are dropped before any
statistic is computed, and missing values are imputed before outlier detection.

Callers may omit telemetry fields they do not need. The steps skip omitted fields.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline import schemas
from costline.config import DEFAULT_CLEANING, CleaningRules
from costline.functions import dates
from costline.functions.burn import dollar_gap
from costline.functions.numeric import EXACT_DECIMALS, finite, round_to
from costline.functions.text import non_empty, tidy_label, tidy_region
from costline.schemas import ACTUAL_SPEND, INTAKE_KEY, PLANNED_SPEND, TELEMETRY_FIELDS
from costline.skew.panel import Panel
from costline.skew.quantiles import with_medians


def unify_missing(
    reports: DataFrame, fields: Collection[str] = TELEMETRY_FIELDS
) -> DataFrame:
    """Normalize NaN, infinities and empty strings to null."""
    normalizers = {schemas.DOUBLE: finite, schemas.STRING: non_empty}
    return reports.withColumns(
        {
            field.name: normalizers[field.dataType](field.name)
            for field in reports.schema
            if field.name in fields and field.dataType in normalizers
        }
    )


def unify_missing_values(reports: DataFrame) -> DataFrame:
    """Apply :func:`unify_missing`, skipping ``project_id`` to preserve partitioning by it."""
    return unify_missing(reports, set(TELEMETRY_FIELDS) - {"project_id"})


def match_date_format(patterns: Sequence[str]) -> Column:
    """Return the first exact ``pattern`` match and ISO ``day`` for a non-``yyyy-MM-dd`` date."""
    result = F.when(dates.parse_day("date").isNotNull(), None)
    for pattern in patterns:
        parsed = F.try_to_date("date", pattern)
        day = dates.format_iso_date(parsed)
        matches = (F.date_format(parsed, pattern) == F.col("date")) & dates.parse_day(
            day
        ).isNotNull()
        result = result.when(matches, F.struct(F.lit(pattern), day))
    return result.cast("struct<pattern: string, day: string>")


def normalize_date_formats(raw: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Convert dates in other formats, such as ``dd/MM/yyyy``, to ISO so cleaning keeps them."""
    if not patterns:
        return raw
    return raw.withColumn(
        "date", F.coalesce(match_date_format(patterns).day, F.col("date"))
    )


def parse_dates(raw: DataFrame) -> DataFrame:
    """Parse the ``date`` column, setting invalid dates to null."""
    return raw.withColumn("date", dates.parse_day("date"))


def _flag_valid_dates(raw: DataFrame) -> DataFrame:
    """Cast the date and flag its validity, so the expensive strict check runs only once."""
    is_valid_date = dates.parse_day("date").isNotNull()
    return raw.withColumns(
        {"date": F.col("date").try_cast("date"), "_is_dated": is_valid_date}
    )


def _filter_valid_dates(flagged: DataFrame) -> DataFrame:
    return flagged.where("_is_dated").drop("_is_dated")


def select_dated_reports(raw: DataFrame) -> DataFrame:
    """Return reports with a valid date, with missing values normalized to null."""
    return unify_missing(_filter_valid_dates(_flag_valid_dates(raw)))


def has_project_id() -> Column:
    """Return whether a raw report has a non-null, non-empty project ID."""
    return F.col("project_id").isNotNull() & (F.col("project_id") != "")


def usable_reports(raw: DataFrame) -> DataFrame:
    """Return reports with a project ID and a valid date, without imputing or capping amounts."""
    return select_dated_reports(raw.where(has_project_id()))


def rejection_reason(has_invalid_date: Column | None = None) -> Column:
    """Return the reason :func:`usable_reports` rejects a raw report, or null if it is kept.

    If the date is already parsed, pass the invalid-date condition as ``has_invalid_date``.
    """
    if has_invalid_date is None:
        has_invalid_date = dates.parse_day("date").isNull()
    return F.when(has_invalid_date, "bad_date").when(~has_project_id(), "no_project")


def select_required_columns(
    raw: DataFrame, *extra_columns: str, key_columns: Sequence[str] = INTAKE_KEY
) -> DataFrame:
    """Select the key, date, project ID, planned and actual spend, plus ``extra_columns``.

    Spark prunes unused columns automatically, but not from the copy of an oversized project.
    """
    required = {
        *key_columns,
        "date",
        "project_id",
        PLANNED_SPEND,
        ACTUAL_SPEND,
        *extra_columns,
    }
    return raw.select(*[name for name in raw.columns if name in required])


def _passthrough_columns(columns: Sequence[str], df: DataFrame) -> list[str]:
    omitted = set(TELEMETRY_FIELDS) - set(df.columns)
    return [name for name in columns if name not in omitted]


def build_report_panel(
    raw: DataFrame, key_columns: Sequence[str] = INTAKE_KEY
) -> Panel:
    """Build a panel of usable reports, one series per project, ordered by date and then key."""
    panel = Panel.of(
        _flag_valid_dates(raw.where(has_project_id())), order=("date", *key_columns)
    )
    return panel.transform(_filter_valid_dates).transform(unify_missing_values)


def fill_with_medians(
    panel: Panel, columns: Sequence[str] = DEFAULT_CLEANING.filled_columns
) -> Panel:
    """Impute nulls with the median of the whole series. An all-null series stays null."""
    columns = _passthrough_columns(columns, panel.ordinary)
    medians = {f"_median_{name}": F.col(name) for name in columns}
    filled = {name: F.coalesce(name, f"_median_{name}") for name in columns}
    return with_medians(panel, medians).with_columns(filled).drop(*medians)


@dataclass(frozen=True)
class OutlierDetector:
    """Outlier detection for one column. Requires the columns from :func:`add_outlier_stats`."""

    column: str
    rules: CleaningRules = DEFAULT_CLEANING

    @property
    def statistics(self) -> dict[str, Column]:
        """The per-series aggregates the detector needs, computed with outliers included."""
        aggregates = {
            "mean": F.avg,
            "stddev": F.stddev_samp,
            "min": F.min,
            "max": F.max,
        }
        return {
            f"_{name}_{self.column}": func(self.column)
            for name, func in aggregates.items()
        }

    @property
    def mean(self) -> Column:
        """The mean of the series."""
        return F.col(f"_mean_{self.column}")

    @property
    def stddev(self) -> Column:
        """The sample standard deviation of the series."""
        return F.col(f"_stddev_{self.column}")

    @property
    def is_outlier(self) -> Column:
        """Whether the value's absolute deviation exceeds the outlier threshold. Never null."""
        # Floating-point error can make the mean of a constant series differ from its value.
        has_variance = F.col(f"_min_{self.column}") < F.col(f"_max_{self.column}")
        exceeds_limit = (
            F.abs(F.col(self.column) - self.mean)
            > self.stddev * self.rules.outlier_deviations
        )
        return F.coalesce(has_variance & exceeds_limit, F.lit(False))

    @property
    def replacement(self) -> Column:
        """The replacement value for an outlier."""
        offset = self.stddev * self.rules.replacement_deviations
        if self.rules.symmetric:
            offset = offset * F.signum(F.col(self.column) - self.mean)
        return round_to(self.mean + offset, EXACT_DECIMALS)

    @property
    def capped(self) -> Column:
        """The value, or its replacement if it is an outlier."""
        return F.when(self.is_outlier, self.replacement).otherwise(F.col(self.column))


def build_outlier_detectors(
    rules: CleaningRules = DEFAULT_CLEANING,
) -> list[OutlierDetector]:
    """Build one detector for each column in ``rules.capped_columns``."""
    return [OutlierDetector(column, rules) for column in rules.capped_columns]


def add_outlier_stats(panel: Panel, detectors: Sequence[OutlierDetector]) -> Panel:
    """Add the per-series statistics that the detectors need to each row."""
    return panel.with_aggregates(
        {n: v for d in detectors for n, v in d.statistics.items()}
    )


def cap_outliers(panel: Panel, rules: CleaningRules = DEFAULT_CLEANING) -> Panel:
    """Replace outliers in a single pass, so that a mistyped amount cannot dominate a total."""
    detectors = [
        OutlierDetector(name, rules)
        for name in _passthrough_columns(rules.capped_columns, panel.ordinary)
    ]
    capped = add_outlier_stats(panel, detectors).with_columns(
        {d.column: d.capped for d in detectors}
    )
    return capped.select(*panel.ordinary.columns)


def standardize_text(reports: DataFrame) -> DataFrame:
    """Trim the labels that reports are grouped by, and upper-case the region."""
    normalizers = {
        "client": tidy_label,
        "region": tidy_region,
        "deployment_status": tidy_label,
    }
    return reports.withColumns(
        {
            name: normalizers[name](name)
            for name in _passthrough_columns(normalizers, reports)
        }
    )


def add_calendar_columns(reports: DataFrame) -> DataFrame:
    """Add the month, ISO week number, weekday name and a weekend flag."""
    return reports.withColumns(
        {
            "month": dates.month_label("date"),
            "week": F.weekofyear("date").cast("long"),
            "day_of_week": dates.day_name("date"),
            "is_weekend": dates.is_weekend("date"),
        }
    )


def add_daily_variance(reports: DataFrame) -> DataFrame:
    """Add each report's spend variance (actual minus planned) in USD."""
    return reports.withColumn(
        "daily_spend_variance_usd", dollar_gap(ACTUAL_SPEND, PLANNED_SPEND)
    )


def repair_amounts(panel: Panel, rules: CleaningRules = DEFAULT_CLEANING) -> Panel:
    """Impute missing values, then cap outliers."""
    return cap_outliers(fill_with_medians(panel, rules.filled_columns), rules)


def add_derived_columns(repaired: DataFrame) -> DataFrame:
    """Add the calendar columns and the daily variance."""
    return add_daily_variance(add_calendar_columns(repaired))


def describe_reports(repaired: DataFrame) -> DataFrame:
    """Apply the row-level cleaning steps: standardize text and add derived columns."""
    return add_derived_columns(standardize_text(repaired))


def clean_panel(reports: Panel, rules: CleaningRules = DEFAULT_CLEANING) -> Panel:
    """Apply all cleaning steps to :func:`build_report_panel` output. Other columns pass through."""
    return repair_amounts(reports, rules).transform(describe_reports)


def clean_reports(
    raw: DataFrame,
    key_columns: Sequence[str] = INTAKE_KEY,
    rules: CleaningRules = DEFAULT_CLEANING,
) -> DataFrame:
    """Return one cleaned row for each raw report with a project ID and a valid date."""
    cleaned = clean_panel(build_report_panel(raw, key_columns), rules)
    return cleaned.rows.select(*schemas.build_clean_schema(key_columns).names)

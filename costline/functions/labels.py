"""Display labels and colours for alerts and the dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from costline.functions.columns import ColumnLike, as_column, map_lookup, reusable
from costline.functions.text import format_one_decimal

CRITICAL = "CRITICAL"
WARNING = "WARNING"
ON_TRACK = "ON TRACK"

# Status flags shown in the executive summary.
STATUS_FLAGS = {CRITICAL: "🔴 CRITICAL", WARNING: "🟡 WARNING", ON_TRACK: "🟢 ON TRACK"}

# Deployment phases, each with the fraction of the schedule at which it starts.
PHASES = (
    (0.00, "Planning"),
    (0.10, "Hardware Procurement"),
    (0.25, "Staging & Config"),
    (0.40, "Site Installation"),
    (0.65, "UAT"),
    (0.80, "Go-Live"),
    (0.90, "Monitoring"),
    (1.00, "Closed"),
)

# Health categories, each with its minimum score.
HEALTH_CATEGORIES = ((0, "Critical"), (60, "At Risk"), (75, "Good"), (90, "Excellent"))

# Inclusive range of displayed overrun percentages that the status table shades orange.
ORANGE_BAND = (5, 10)


def _bucket_label(value: ColumnLike, buckets: Sequence[tuple[float, str]]) -> Column:
    """Return the label of the bucket containing the value. The first bucket has no lower bound."""
    value = as_column(value)
    label = F.when(value.isNull(), F.lit(None))
    for lower_bound, name in reversed(buckets[1:]):
        label = label.when(value >= lower_bound, name)
    return label.otherwise(buckets[0][1])


def deployment_phase(progress: ColumnLike) -> Column:
    """Return the expected deployment phase for the elapsed fraction of the schedule."""
    return _bucket_label(progress, PHASES)


def health_category(score: ColumnLike) -> Column:
    """Return the category for a health score, or null if the score is null."""
    return _bucket_label(score, HEALTH_CATEGORIES)


@reusable
def budget_status(
    critical: ColumnLike = "is_critical_overrun",
    warning: ColumnLike = "is_warning_overrun",
) -> Column:
    """Combine the critical and warning overrun flags into a single status."""
    status = F.when(as_column(critical), CRITICAL).when(as_column(warning), WARNING)
    return status.otherwise(ON_TRACK)


def status_flag(status: ColumnLike) -> Column:
    """Prefix a budget status with its traffic-light emoji."""
    return map_lookup(status, STATUS_FLAGS)


def overrun_band(displayed_percent: ColumnLike) -> Column:
    """Return the colour for a displayed overrun. May differ from the status flag at a threshold."""
    percent = as_column(displayed_percent)
    low, high = ORANGE_BAND
    return (
        F.when(percent > high, "red")
        .when(percent >= low, "orange")
        .when(percent < low, "green")
    )


def overrun_label(displayed_percent: ColumnLike) -> Column:
    """Format a percentage without a trailing ``.0``, such as ``3.6%`` or ``3%``."""
    return F.concat(
        F.regexp_replace(format_one_decimal(displayed_percent), r"\.0$", ""), F.lit("%")
    )

"""Column expressions for budget metrics.

Each formula rounds its result, and downstream formulas use the rounded value. This
is deliberate: any row of the published table can be reproduced by hand, and an
overrun shown as 10.00% is never treated as being above 10%.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from costline.config import DEFAULT_BURN, BurnRules
from costline.functions.columns import ColumnLike, as_column, reusable
from costline.functions.numeric import ratio, round_to

_MAX_HEALTH_SCORE = 100.0


@reusable
def dollar_gap(amount: ColumnLike, baseline: ColumnLike) -> Column:
    """Return the amount minus the baseline, rounded to cents."""
    return round_to(as_column(amount) - as_column(baseline), 2)


@reusable
def burn_rate(spent: ColumnLike, planned: ColumnLike) -> Column:
    """Return the ratio of actual to planned spend (1 is on budget), or null if planned is zero."""
    return round_to(ratio(spent, planned), 4)


def overrun(rate: ColumnLike) -> Column:
    """Convert a burn rate to an overrun fraction, which is negative when under budget."""
    return round_to(as_column(rate) - 1, 4)


@reusable
def is_critical(
    overrun_fraction: ColumnLike, rules: BurnRules = DEFAULT_BURN
) -> Column:
    """Return whether the overrun exceeds the critical threshold, or false if it is null."""
    return F.coalesce(as_column(overrun_fraction) > rules.critical_above, F.lit(False))


@reusable
def is_warning(overrun_fraction: ColumnLike, rules: BurnRules = DEFAULT_BURN) -> Column:
    """Return whether the overrun exceeds the warning threshold but not the critical one."""
    fraction = as_column(overrun_fraction)
    in_band = (fraction > rules.warning_above) & (fraction <= rules.critical_above)
    return F.coalesce(in_band, F.lit(False))


@reusable
def projected_spend(spent: ColumnLike, timeline_fraction: ColumnLike) -> Column:
    """Extrapolate final spend from the current run rate; null if no time has elapsed."""
    return round_to(ratio(spent, timeline_fraction), 2)


@reusable
def health_score(
    overrun_fraction: ColumnLike,
    delay_days: ColumnLike,
    rules: BurnRules = DEFAULT_BURN,
) -> Column:
    """Return 100 minus capped overspend and shipping delay penalties; null if either is null.

    Underspending adds no points, but early shipping does and can raise the score above 100.
    """
    fraction = as_column(overrun_fraction)
    delay = as_column(delay_days)
    overrun_penalty = F.greatest(fraction, F.lit(0.0)) * rules.points_per_overrun
    score = (
        _MAX_HEALTH_SCORE
        - F.least(overrun_penalty, F.lit(rules.max_overrun_penalty))
        - F.least(delay * rules.points_per_delay_day, F.lit(rules.max_delay_penalty))
    )
    has_inputs = fraction.isNotNull() & delay.isNotNull()
    return F.when(has_inputs, round_to(F.greatest(score, F.lit(0.0)), 1))


@reusable
def as_percent(fraction: ColumnLike, decimals: int = 1) -> Column:
    """Convert a fraction to a rounded percentage."""
    return round_to(as_column(fraction) * 100, decimals)

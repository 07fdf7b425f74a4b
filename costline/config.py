"""Configurable business rules for data cleaning and budget alerts."""

from dataclasses import dataclass

from costline.schemas import ACTUAL_SPEND, SHIPPING_DELAY, HARDWARE_ACTUAL, LABOUR_HOURS


@dataclass(frozen=True)
class CleaningRules:
    """Columns to impute and cap, and the outlier thresholds in standard deviations.

    By default both high and low outliers are replaced with the mean *plus*
    ``replacement_deviations``, which errs on the side of overspend. With
    ``symmetric``, low outliers are replaced with the mean minus that distance.
    """

    filled_columns: tuple[str, ...] = (
        ACTUAL_SPEND,
        HARDWARE_ACTUAL,
        LABOUR_HOURS,
        SHIPPING_DELAY,
    )
    capped_columns: tuple[str, ...] = (ACTUAL_SPEND, HARDWARE_ACTUAL)
    outlier_deviations: float = 3.0
    replacement_deviations: float = 2.5
    symmetric: bool = False


@dataclass(frozen=True)
class BurnRules:
    """Alert thresholds, as overrun fractions, and health score penalties."""

    warning_above: float = 0.05
    critical_above: float = 0.10
    points_per_overrun: float = 300.0
    max_overrun_penalty: float = 60.0
    points_per_delay_day: float = 2.0
    max_delay_penalty: float = 20.0

    def __post_init__(self) -> None:
        if self.warning_above > self.critical_above:
            raise ValueError("warning_above must not exceed critical_above")


DEFAULT_CLEANING = CleaningRules()
DEFAULT_BURN = BurnRules()

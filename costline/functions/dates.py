"""Date and time expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from costline.functions.columns import ColumnLike, as_column, reusable

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


@reusable
def parse_day(text: ColumnLike) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for malformed or invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_iso_date(day: ColumnLike) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return as_column(day).cast("string")


@reusable
def month_label(day: ColumnLike) -> Column:
    """Format the date's month as ``yyyy-MM``."""
    return F.substring(format_iso_date(day), 1, 7)


def quarter_label(day: ColumnLike) -> Column:
    """Format the date's quarter, such as ``2024-Q3``. The labels sort chronologically."""
    return F.concat(
        F.substring(format_iso_date(day), 1, 4),
        F.lit("-Q"),
        F.quarter(day).cast("string"),
    )


@reusable
def day_name(day: ColumnLike) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(_DAY_NAMES)), F.weekday(day))


@reusable
def is_weekend(day: ColumnLike) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(day) >= _DAY_NAMES.index("Saturday")


def week_start(day: ColumnLike) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(day, F.weekday(day))


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("long")


@reusable
def days_spanned(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return days_between(start, end) + 1


def clock_micros(timestamp: ColumnLike) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, treating every day as 24 hours."""
    since_epoch = as_column(timestamp) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(18, 6)") * 1_000_000).cast("long")

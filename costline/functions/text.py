"""Expressions for normalizing input strings and formatting output values."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from costline.functions.columns import ColumnLike, as_column, reusable
from costline.functions.numeric import round_to

# Every character with Unicode's White_Space property. Spark's trim removes only U+0020.
_WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


@reusable
def non_empty(text: ColumnLike) -> Column:
    """Replace an empty string with null."""
    return F.nullif(as_column(text), F.lit(""))


@reusable
def tidy_label(text: ColumnLike) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return non_empty(F.btrim(text, F.lit(_WHITE_SPACE)))


@reusable
def tidy_region(text: ColumnLike) -> Column:
    """Normalize a region name by trimming and uppercasing it."""
    return F.upper(tidy_label(text))


def _format_number(value: ColumnLike, pattern: str, decimals: int) -> Column:
    """Round and format non-null values; the formatter alone rounds half up and prints null as text."""
    value = as_column(value)
    return F.when(
        value.isNotNull(), F.format_string(pattern, round_to(value, decimals))
    )


def format_one_decimal(value: ColumnLike) -> Column:
    """Format a number with exactly one decimal place, such as ``11.0``."""
    return _format_number(value, "%.1f", 1)


def whole_dollar_text(amount: ColumnLike) -> Column:
    """Format an amount in whole dollars with thousands separators, such as ``12,345``."""
    return _format_number(amount, "%,.0f", 0)


def fill_template(template: str, missing: str = "", **fields: Column) -> Column:
    """Fill each ``{name}`` from ``fields`` or the column of that name, using ``missing`` for nulls."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(F.coalesce(fields.get(name, name), F.lit(missing)))
    return F.concat(*parts)

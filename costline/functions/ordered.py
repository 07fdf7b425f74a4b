"""Aggregates that select the first or last value of a group by an ordering key.

They replace sorting a group and taking its first or last row. Because they
support map-side partial aggregation, a large group costs no more than many
small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from costline.functions.columns import ColumnLike, as_column, reusable
from costline.schemas import REPORT_ORDER


@reusable
def first_known(value: ColumnLike, order_by: Sequence[str] = REPORT_ORDER) -> Column:
    """Return the earliest non-null value."""
    return F.min_by(value, F.when(as_column(value).isNotNull(), F.struct(*order_by)))


@reusable
def last_known(value: ColumnLike, order_by: Sequence[str] = REPORT_ORDER) -> Column:
    """Return the latest non-null value."""
    return F.max_by(value, F.when(as_column(value).isNotNull(), F.struct(*order_by)))


def last_row_value(value: ColumnLike, order_by: Sequence[str] = REPORT_ORDER) -> Column:
    """Return the value from the last row, even if it is null."""
    return F.max_by(value, order_by[0] if len(order_by) == 1 else F.struct(*order_by))


@reusable
def last_sighting(value: ColumnLike, order_by: Sequence[str] = REPORT_ORDER) -> Column:
    """Like :func:`last_known`, but return a struct of the ordering columns and ``value``.

    These structs can be merged with ``max``, so fine-grained groups can be
    rolled up without rescanning the rows.
    """
    value = as_column(value)
    return F.max(F.when(value.isNotNull(), F.struct(*order_by, value.alias("value"))))

"""Helpers for building column expressions."""

from collections.abc import Callable, Hashable, Mapping
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str
Expressions = TypeVar("Expressions")


def reusable(func: Callable[..., Expressions]) -> Callable[..., Expressions]:
    """Memoize an expression builder for hashable arguments, such as column names and constants.

    Each expression node costs several JVM calls, and a streaming job needs the same few hundred
    in every micro-batch. Caching is safe because expressions are immutable and hold no data.
    """
    cached_func = lru_cache(maxsize=256)(func)

    @wraps(func)
    def wrapper(*args: object, **kwargs: object) -> Expressions:
        is_cacheable = all(
            isinstance(value, Hashable) for value in (*args, *kwargs.values())
        )
        return (cached_func if is_cacheable else func)(*args, **kwargs)

    return wrapper


@reusable
def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a ``Column``, passing other values through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnLike]) -> list[Column]:
    """Alias each expression in a mapping with its key."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def named_struct(**fields: ColumnLike) -> Column:
    """Build a struct with the given fields."""
    return F.struct(*alias_columns(fields))


def explode_structs(*structs: Column) -> Column:
    """Turn each input row into one output row per struct, with the struct's fields as columns."""
    return F.inline(F.array(*structs))


def map_lookup(key: ColumnLike, mapping: Mapping[str, object]) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    literal_map = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.try_element_at(literal_map, as_column(key))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive value once however often it is referenced."""
    return F.transform(F.array(value), func)[0]

"""Helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row regardless of how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality: null equals null and differs from any non-null value."""
    return ~as_column(left).eqNullSafe(as_column(right))


def or_default(value: ColumnOrName, default: object) -> Column:
    """Replace nulls with the literal ``default``."""
    return coalesce(value, lit(default))

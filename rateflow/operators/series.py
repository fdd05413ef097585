"""Window helpers for date-indexed time series.

Each input has one row per key and date, so a window partition holds at most one row per day of history,
regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, struct, unix_date, when


def series_window(keys: Sequence[str], day: str = "date_val") -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy(day)


def day_range_window(
    keys: Sequence[str], start: int, end: int, day: str = "date_val"
) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` calendar days from each row; negative offsets look back."""
    return Window.partitionBy(*keys).orderBy(unix_date(day)).rangeBetween(start, end)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    day: str = "date_val",
    step: int = 1,
) -> DataFrame:
    """Add ``prev``, a struct of the previous row's ``columns`` if it is exactly ``step`` days earlier, else null."""
    window = series_window(keys, day)
    is_adjacent = datediff(day, lag(day).over(window)) == step
    return df.withColumn("prev", when(is_adjacent, lag(struct(*columns)).over(window)))


def filter_consecutive(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    day: str = "date_val",
    step: int = 1,
) -> DataFrame:
    """Keep rows whose previous row is exactly ``step`` days earlier, adding that row's ``columns`` as ``prev``."""
    return with_previous(df, keys, columns, day, step).where(col("prev").isNotNull())


def with_run_id(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    day: str = "date_val",
    step: int = 1,
) -> DataFrame:
    """Add ``run``, a gaps-and-islands id for consecutive rows with the same key and value.

    A date gap or a different value ends a run. Ids are unique only within a key and value.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys, value_col).orderBy(day))
    return df.withColumn("run", unix_date(day) - row_number * step)

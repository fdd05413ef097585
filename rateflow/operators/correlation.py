"""Pairwise Pearson correlation for a bounded set of daily series, computed over overlapping days."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    signum,
    sqrt,
    try_divide,
    when,
    year,
)

# Relative differences within this tolerance are rounding error from the division that produced the values.
_ROUNDING_TOLERANCE = 1e-14

_MOMENTS_SCHEMA = """
    name_a string, name_b string, days bigint, products double,
    sum_a double, squares_a double, low_a double, high_a double,
    sum_b double, squares_b double, low_b double, high_b double
"""


def pairwise_correlation(
    df: DataFrame, name_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Return ``name_a, name_b, days, correlation`` for each pair of overlapping series, with ``name_a < name_b``.

    The correlation is null if either series is constant on the overlapping days. To avoid a self-join, each
    calendar year is pivoted to a days-by-series matrix, and matrix products give the sums for all pairs at once.
    """

    def compute_moments(year_pdf: pd.DataFrame) -> pd.DataFrame:
        pivoted = year_pdf.pivot(index="day", columns="name").sort_index(axis="columns")
        names = pivoted["value"].columns.to_numpy()
        values = pivoted["value"].to_numpy()
        is_present = ~np.isnan(values)
        weights = is_present.astype(float)
        centered = np.nan_to_num(pivoted["centered"].to_numpy())
        # Entry [i, j] of each matrix is a statistic of series i over the days it overlaps with series j.
        stats = {
            "sum": centered.T @ weights,
            "squares": (centered**2).T @ weights,
            "low": np.column_stack(
                [np.fmin.reduce(values[day_mask]) for day_mask in is_present.T]
            ),
            "high": np.column_stack(
                [np.fmax.reduce(values[day_mask]) for day_mask in is_present.T]
            ),
        }
        overlap_days = (weights.T @ weights).astype("int64")
        a, b = np.nonzero(np.triu(overlap_days, 1))
        return pd.DataFrame(
            {"name_a": names[a], "name_b": names[b], "days": overlap_days[a, b]}
            | {"products": (centered.T @ centered)[a, b]}
            | {f"{stat}_a": matrix[a, b] for stat, matrix in stats.items()}
            | {f"{stat}_b": matrix[b, a] for stat, matrix in stats.items()}
        )

    def centered_norm(side: str) -> Column:
        low = F.min(f"low_{side}")
        high = F.max(f"high_{side}")
        has_variance = high - low > _ROUNDING_TOLERANCE * greatest(
            F.abs(low), F.abs(high)
        )
        sum_squares = F.sum(f"squares_{side}") - F.sum(f"sum_{side}") ** 2 / F.sum(
            "days"
        )
        return when(has_variance & (sum_squares > 0), sqrt(sum_squares))

    # Center each series on its mean to avoid catastrophic cancellation in the sums of squares.
    centered_df = df.select(
        col(name_col).alias("name"),
        col(date_col).alias("day"),
        col(value_col).alias("value"),
        (col(value_col) - avg(value_col).over(Window.partitionBy(name_col))).alias(
            "centered"
        ),
    )
    comoment = F.sum("products") - F.sum("sum_a") * F.sum("sum_b") / F.sum("days")
    ratio = col("ratio")
    return (
        centered_df.groupBy(year("day"))
        .applyInPandas(compute_moments, _MOMENTS_SCHEMA)
        .groupBy("name_a", "name_b")
        .agg(
            F.sum("days").alias("days"),
            try_divide(comoment, centered_norm("a") * centered_norm("b")).alias(
                "ratio"
            ),
        )
        .withColumn(
            "correlation", when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio)
        )
        .drop("ratio")
    )

"""Detection of persistent regime changes, as opposed to spikes, brief volatility and temporarily stale feeds.

Each day is evaluated by comparing the three blocks of valid days before it with the three starting on it. Block
sums are differences of running totals, so the cost per day is independent of block length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from rateflow.functions.columns import or_default
from rateflow.operators.series import series_window, day_range_window
from rateflow.plans.history.current import SERIES, SERIES_DAY

_NUM_BLOCKS = 3
_RUNNING_TOTAL_COLUMNS = ("days", "levels", "moving_days", "movement")
# Evidence ranks, lowest first. Of two nearby candidates, the higher-ranked one is assumed to explain the other.
_VOLATILITY, _PEG, _SHIFT = range(3)


@dataclass(frozen=True)
class RegimeThresholds:
    """Thresholds for regime change detection. Moves are absolute log returns, so 0.1 is about 10%."""

    block_days: int = 30
    # A day at least this far above or below both of its neighbors is dropped as an outlier.
    spike: float = 0.05
    # A level shift is a single move that meets a minimum size (lower if pegged) and a multiple of the mean move.
    min_shift: float = 0.1
    min_shift_from_peg: float = 0.02
    shift_to_usual: float = 8.0
    # Fraction of that move that must persist between the mean levels of the blocks before and after it.
    shift_kept: float = 0.75
    # Fraction of days on which the rate moves: the maximum for a pegged series and the minimum for a floating one.
    pegged_share: float = 0.03
    floating_share: float = 0.7
    # The factor by which the mean move must change, overall and between every block before and every block after.
    volatility_factor: float = 2.5
    block_factor: float = 2.0


@dataclass(frozen=True)
class _BlockSpan:
    """The valid days between two block boundaries. Boundary 0 is immediately before the day being evaluated."""

    start: int
    end: int

    def total(self, name: str) -> Column:
        return expr(f"`border {self.end}`.{name} - `border {self.start}`.{name}")

    def level(self) -> Column:
        return try_divide(self.total("levels"), self.total("days"))

    def moving_share(self) -> Column:
        return try_divide(self.total("moving_days"), self.total("days"))

    def usual_move(self) -> Column:
        return try_divide(self.total("movement"), self.total("moving_days"))


_BEFORE = _BlockSpan(-_NUM_BLOCKS, 0)
_AFTER = _BlockSpan(0, _NUM_BLOCKS)


def _compute_log_changes(
    daily_df: DataFrame, thresholds: RegimeThresholds
) -> DataFrame:
    """Drop spikes, then compute the log rate (``level``), log return (``step``) and calendar days since the last move."""
    window = series_window(SERIES)
    log_rate = col("level")
    log_return = col("step")
    diff_prev = log_rate - lag(log_rate).over(window)
    diff_next = log_rate - lead(log_rate).over(window)
    is_spike = (diff_prev * diff_next > 0) & (
        least(F.abs(diff_prev), F.abs(diff_next)) >= thresholds.spike
    )
    move_date = when(log_return.isNull() | (log_return != 0), col("date_val"))
    last_move_date = F.max(move_date).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_df.select(*SERIES_DAY, log("rate").alias("level"))
        .withColumn("is_spike", or_default(is_spike, False))
        .where(~col("is_spike"))
        .withColumn("step", diff_prev)
        .select(
            *SERIES_DAY,
            "level",
            "step",
            datediff("date_val", last_move_date).alias("idle_days"),
        )
        .where(log_return.isNotNull())
    )


def _with_boundary_totals(
    returns_df: DataFrame, thresholds: RegimeThresholds
) -> DataFrame:
    """Add the running totals at each block boundary. Blocks are truncated at the ends of the series."""
    window = series_window(SERIES)
    log_return = col("step")
    # Scale a move after a gap or flat period to one day. Exclude jumps, which don't reflect typical volatility.
    daily_move = when(
        (log_return != 0) & (F.abs(log_return) < thresholds.min_shift),
        F.abs(log_return) / sqrt("idle_days"),
    )
    metrics = (
        lit(1.0),
        col("level"),
        daily_move.isNotNull().cast("double"),
        or_default(daily_move, 0.0),
    )

    def sum_metrics(frame_end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return struct(
            *(
                F.sum(metric).over(frame).alias(name)
                for name, metric in zip(_RUNNING_TOTAL_COLUMNS, metrics)
            )
        )

    def get_boundary_totals(offset: int) -> Column:
        fallback = (
            col("whole")
            if offset > 0
            else struct(*(lit(0.0).alias(name) for name in _RUNNING_TOTAL_COLUMNS))
        )
        return coalesce(
            lead("so_far", offset * thresholds.block_days - 1).over(window), fallback
        )

    totals_df = returns_df.withColumns(
        {
            "so_far": sum_metrics(Window.currentRow),
            "whole": sum_metrics(Window.unboundedFollowing),
        }
    )
    return totals_df.withColumns(
        {
            f"border {offset}": get_boundary_totals(offset)
            for offset in range(-_NUM_BLOCKS, _NUM_BLOCKS + 1)
        }
    )


def _evidence_struct(rank: int, strength: Column, kind: Column) -> Column:
    return struct(
        lit(rank).alias("rank"), strength.alias("strength"), kind.alias("kind")
    )


def _is_pegged(span: _BlockSpan, thresholds: RegimeThresholds) -> Column:
    return (span.total("days") >= 2 * thresholds.block_days) & (
        span.moving_share() <= thresholds.pegged_share
    )


def _is_floating(
    span: _BlockSpan, thresholds: RegimeThresholds, min_blocks: int
) -> Column:
    return (span.total("days") >= min_blocks * thresholds.block_days) & (
        span.moving_share() >= thresholds.floating_share
    )


def _detect_level_shift(thresholds: RegimeThresholds) -> Column:
    log_return = col("step")
    before = _BlockSpan(-1, 0)
    after = _BlockSpan(0, 1)
    volatility_threshold = (
        thresholds.shift_to_usual * before.usual_move() * sqrt("idle_days")
    )
    min_shift = when(
        _is_pegged(_BEFORE, thresholds), thresholds.min_shift_from_peg
    ).otherwise(greatest(volatility_threshold, lit(thresholds.min_shift)))
    has_enough_days = (
        least(before.total("days"), after.total("days")) >= thresholds.block_days / 3
    )
    is_sustained = (
        try_divide(after.level() - before.level(), log_return) >= thresholds.shift_kept
    )
    kind = when(log_return > 0, "devaluation").otherwise("revaluation")
    return when(
        (F.abs(log_return) >= min_shift) & has_enough_days & is_sustained,
        _evidence_struct(_SHIFT, F.abs(log_return), kind),
    )


def _detect_peg_change(thresholds: RegimeThresholds) -> Column:
    peg_broken = (
        (col("step") != 0)
        & _is_pegged(_BEFORE, thresholds)
        & _is_floating(_AFTER, thresholds, min_blocks=1)
    )
    peg_started = (
        (col("step") == 0)
        & _is_pegged(_AFTER, thresholds)
        & _is_floating(_BEFORE, thresholds, min_blocks=1)
    )
    strength = F.abs(_AFTER.moving_share() - _BEFORE.moving_share())
    return when(
        peg_broken | peg_started,
        _evidence_struct(
            _PEG, strength, when(peg_broken, "peg_broken").otherwise("peg_started")
        ),
    )


def _detect_volatility_change(thresholds: RegimeThresholds) -> Column:
    def is_more_volatile(span: _BlockSpan, baseline: _BlockSpan) -> Column:
        span_moves, baseline_moves = (
            [
                _BlockSpan(offset, offset + 1).usual_move()
                for offset in range(side.start, side.end)
            ]
            for side in (span, baseline)
        )
        all_blocks_exceed = least(*span_moves) >= thresholds.block_factor * greatest(
            *baseline_moves
        )
        return (
            span.usual_move() >= thresholds.volatility_factor * baseline.usual_move()
        ) & all_blocks_exceed

    increased = is_more_volatile(_AFTER, _BEFORE)
    decreased = is_more_volatile(_BEFORE, _AFTER)
    both_floating = _is_floating(_BEFORE, thresholds, min_blocks=2) & _is_floating(
        _AFTER, thresholds, min_blocks=2
    )
    # Log-likelihood gain from fitting two Laplace distributions to the moves instead of one; peaks at the change point.
    pooled_scale = _BlockSpan(-_NUM_BLOCKS, _NUM_BLOCKS).usual_move()
    gain = sum(
        side.total("moving_days") * log(try_divide(pooled_scale, side.usual_move()))
        for side in (_BEFORE, _AFTER)
    )
    kind = when(
        _AFTER.usual_move() > _BEFORE.usual_move(), "volatility_rose"
    ).otherwise("volatility_fell")
    return when(
        both_floating & (increased | decreased),
        _evidence_struct(_VOLATILITY, gain, kind),
    )


def detect_regime_changes(
    daily_df: DataFrame, thresholds: RegimeThresholds = RegimeThresholds()
) -> DataFrame:
    """Return one row per series and regime start date, with the rate level and mean daily move before and after.

    ``kind`` is ``devaluation``, ``revaluation``, ``peg_broken``, ``peg_started``, ``volatility_rose`` or
    ``volatility_fell``. A change is reported only once it has persisted. All level shifts are kept; any other
    candidate is kept only if it has the strongest evidence within two blocks on either side.
    """
    evidence = coalesce(
        _detect_level_shift(thresholds),
        _detect_peg_change(thresholds),
        _detect_volatility_change(thresholds),
    )
    summary_cols = {
        "rate_before": exp(_BlockSpan(-1, 0).level()),
        "rate_after": exp(_BlockSpan(0, 1).level()),
        "daily_move_pct_before": 100 * or_default(_BEFORE.usual_move(), 0.0),
        "daily_move_pct_after": 100 * or_default(_AFTER.usual_move(), 0.0),
    }
    priority = struct("evidence", (-unix_date("date_val")).alias("earliness"))
    max_priority = F.max(priority).over(
        day_range_window(SERIES, -2 * thresholds.block_days, 2 * thresholds.block_days)
    )
    return (
        _with_boundary_totals(_compute_log_changes(daily_df, thresholds), thresholds)
        .withColumn("evidence", evidence)
        .where(isnotnull("evidence"))
        .withColumns(
            {
                **summary_cols,
                "stands": (col("evidence.rank") == _SHIFT) | (priority == max_priority),
            }
        )
        .where("stands")
        .select(
            *SERIES,
            col("date_val").alias("change_date"),
            "evidence.kind",
            *summary_cols,
        )
    )

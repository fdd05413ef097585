"""Curriculum data mixing: sample sources according to weights that change during training.

A source's schedule lists its weight at evenly spaced points from the start of training (0) to the end (1), with
linear interpolation in between. The integral of the schedule determines the source's target word count. The
cumulative integral, scaled to that target, is the number of words the source must have contributed at each point.
Each source's documents are read in the same shuffled order in every epoch, and a document's position is the point
at which the cumulative target reaches its midpoint. Sorting by position interleaves the sources as scheduled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    collect_list,
    element_at,
    exists,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_count,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rateflow.functions.columns import let, or_default
from rateflow.llm.frames import (
    broadcast_if_small,
    typed_lit,
    document_key,
    pack_rows,
    settle,
    unpack_rows,
)
from rateflow.llm.ordering import with_row_numbers, with_exclusive_prefix_sums


@dataclass(frozen=True)
class Curriculum:
    """Mixing configuration. ``schedules`` has one row per source, including null: ``source`` and a ``weights`` array.

    The total word budget is ``volume`` times the corpus word count. Each source is capped at ``max_epochs`` times its
    own word count, and any excess is redistributed to the others by weight. Sources without a schedule are excluded.
    """

    schedules: DataFrame
    volume: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, positions, starts`` for every input row.

        ``positions`` holds the training position of each sampled copy, and ``starts`` its word offset once all copies
        are sorted by position. Sizes count words delimited by ASCII whitespace. Documents are never split, so a source
        misses its target by at most half a document. Null, empty and blank texts have size 0 and are never sampled.
        A null source is treated like any other. Duplicate rows and rows with null or duplicate ids each count as a
        document. The result is deterministic regardless of partitioning, and empty input produces no rows.
        """
        size_cols = ("size", "source_size", "target")
        position = col("position")
        positions_df = self._place(_compute_document_sizes(docs)).select(
            "key", "source", *size_cols, "positions"
        )
        copies = (
            settle(positions_df.withColumn("serial", monotonically_increasing_id()))
            .withColumn("position", explode_outer("positions"))
            .withColumn("words", when(position.isNull(), 0).otherwise(col("size")))
        )
        return (
            with_exclusive_prefix_sums(
                copies.drop("positions"), [], ["position", "key"], start="words"
            )
            .groupBy("serial", "key", "source", *size_cols)
            .agg(
                F.sum("words").alias("taken"),
                sort_array(collect_list(position)).alias("positions"),
                sort_array(
                    collect_list(when(position.isNotNull(), col("start")))
                ).alias("starts"),
            )
            .select("key.doc_id", *size_cols, "taken", "source", "positions", "starts")
        )

    def mix(self, docs: DataFrame, with_positions: bool = True) -> DataFrame:
        """Return the document copies sampled by ``plan``, range-sorted by position, with all input columns.

        ``with_positions`` adds ``epoch`` and ``position``, replacing any existing columns with those names.
        """
        doc_sizes = _compute_document_sizes(docs)
        copies = self._place(doc_sizes).select(
            "key", posexplode("positions").alias("epoch", "position")
        )
        sorted_df = (
            _deduplicate_by_key(pack_rows(docs, key=_row_key()), doc_sizes)
            .join(copies, "key")
            .orderBy("position", "key")
        )
        return (
            unpack_rows(sorted_df, "epoch", "position")
            if with_positions
            else unpack_rows(sorted_df)
        )

    def _place(self, doc_sizes: DataFrame) -> DataFrame:
        hashed_df = doc_sizes.withColumn("lot", xxhash64(lit(self.seed), "key"))
        offsets_df = with_exclusive_prefix_sums(
            hashed_df, ["source"], ["lot", "key"], words_before="size"
        )
        targets = self._targets(doc_sizes).withColumnRenamed("source", "own_source")
        joined_df = offsets_df.join(
            targets, col("source").eqNullSafe(col("own_source"))
        )
        midpoints = transform(
            sequence(lit(0), lit(self.max_epochs - 1)),
            lambda epoch: epoch * col("source_size")
            + col("words_before")
            + col("size") / 2,
        )
        sampled_midpoints = F.filter(
            midpoints, lambda midpoint: (col("size") > 0) & (midpoint < col("target"))
        )
        weights, areas, target = map(col, ("weights", "areas", "target"))
        positions = transform(
            sampled_midpoints,
            lambda midpoint: _inverse_cdf(weights, areas, midpoint / target),
        )
        return joined_df.withColumn("positions", positions)

    def _targets(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute ``source, source_size, weights, areas, target`` without collecting the sources to one node."""
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        schedules = self.schedules.select(col("source").alias("own_source"), "weights")
        sources = settle(
            source_sizes.join(
                schedules, col("source").eqNullSafe(col("own_source")), "left"
            )
            .select(
                "source",
                "source_size",
                _normalise_schedule(col("weights")).alias("weights"),
            )
            .withColumn("areas", _cumulative_integral(col("weights")))
            .withColumns(
                {
                    "weight": element_at("areas", -1),
                    "limit": self.max_epochs * col("source_size"),
                }
            )
            .withColumn("full_at", try_divide("limit", "weight"))
        )
        total_words, total_weight = sources.agg(
            or_default(F.sum("source_size"), 0), or_default(F.sum("weight"), 0)
        ).first()
        # Water-filling: sources reach their caps in ``full_at`` order. Treating the wrong prefix of sources as capped
        # underestimates the words per unit of weight, so the maximum over all prefixes is the correct value.
        weighted_sources = sources.where("weight > 0")
        prefix_sums = with_exclusive_prefix_sums(
            weighted_sources, [], ["full_at", "source"], given="limit", gone="weight"
        )
        words_per_weight = try_divide(
            self.volume * total_words - col("given"), total_weight - col("gone")
        )
        (words_per_weight,) = prefix_sums.agg(
            or_default(F.max(words_per_weight), 0.0)
        ).first()
        target = least(col("limit").cast("double"), words_per_weight * col("weight"))
        return sources.select(
            "source", "source_size", "weights", "areas", target.alias("target")
        )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the distinct sources, ordered by code point with null last."""
    sources = docs.select(col("source").isNull().alias("is_null"), "source").distinct()
    numbered_sources = with_row_numbers(sources, [], ["is_null", "source"], "turn")
    weights = typed_lit(schedules, "array<array<double>>")[col("turn") % len(schedules)]
    return numbered_sources.select("source", weights.alias("weights"))


def _row_key() -> Column:
    return document_key(to_json(struct("*").dropFields("text")))


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    word_count = or_default(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), 0).cast(
        "long"
    )
    return settle(
        docs.select(_row_key().alias("key"), "source", word_count.alias("size"))
    )


def _deduplicate_by_key(rows: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Deduplicate rows by key. Only duplicate keys go through the aggregation shuffle, so a later join can split a hot key."""
    duplicate_keys = settle(
        doc_sizes.groupBy("key").count().where("count > 1").select("key")
    )
    if duplicate_keys.isEmpty():
        return rows
    unique_rows, duplicate_rows = (
        rows.join(broadcast_if_small(duplicate_keys), "key", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates(["key"]))


def _normalise_schedule(weights: Column) -> Column:
    """Validate a schedule and pad it to at least two points. A single weight is constant; no weights means zero."""
    weights = weights.cast("array<double>")
    is_invalid = exists(
        weights,
        lambda weight: ~or_default((weight >= 0) & (weight < float("inf")), False),
    )
    return (
        when(is_invalid, raise_error("Weights must be finite and not negative."))
        .when(size(weights) > 1, weights)
        .otherwise(array_repeat(or_default(get(weights, 0), 0.0), 2))
    )


def _cumulative_integral(weights: Column) -> Column:
    """Return the cumulative area under a schedule at each of its points, using the trapezoidal rule."""
    n_segments = size(weights) - 1
    return aggregate(
        sequence(lit(1), n_segments),
        array(lit(0.0)),
        lambda areas, i: array_append(
            areas,
            element_at(areas, -1) + (weights[i - 1] + weights[i]) / 2 / n_segments,
        ),
    )


def _inverse_cdf(weights: Column, areas: Column, fraction: Column) -> Column:
    """Return the position where the area under a schedule reaches ``fraction`` of its total (0 < fraction < 1)."""
    n_segments = size(weights) - 1
    target_area = fraction * element_at(areas, -1)

    def solve_in_segment(i: Column) -> Column:
        # Solve weight * x + slope * x^2 / 2 = residual, in a form that is numerically stable as the slope nears zero.
        residual = (target_area - areas[i]) * n_segments
        weight = weights[i]
        slope = weights[i + 1] - weights[i]
        return (
            i
            + 2
            * residual
            / (
                weight
                + sqrt(greatest(weight * weight + 2 * slope * residual, lit(0.0)))
            )
        ) / n_segments

    return let(
        size(F.filter(areas, lambda area: area < target_area)) - 1, solve_in_segment
    )

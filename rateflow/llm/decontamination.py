"""Benchmark contamination detection using a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is represented as a set of word shingles with their offsets. A document span that
contains a fraction t of those n shingles must contain at least one of any n - ceil(t n) + 1 of them. The join uses
those that are rarest in the corpus, called the window's prefix; for exact containment this is a single shingle.
When a prefix shingle matches, its offset determines the candidate span. If that span is within the bounds of the
document, its words are verified against the window's. Only built-in expressions are used.

Words are runs of ASCII letters, digits and non-ASCII characters. ASCII letters are matched case-insensitively.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha1,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    xxhash64,
)

from rateflow.functions.columns import or_default
from rateflow.llm.frames import (
    broadcast_if_small,
    total_span_length,
    document_key,
    merge_spans,
    pack_rows,
    settle,
    unpack_rows,
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIXED_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for sliding windows from ``benchmark``, a table of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item. Shorter items yield one window; items with null text or
    no words yield none. Duplicate items count once. Items with a null id still mark a document as contaminated, but
    aren't listed or counted. A window matches if at least the fraction ``min_containment`` of its shingles appear at
    their expected offsets.
    """

    benchmark: DataFrame
    window_words: int = 10
    shingle_words: int = 5
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.min_containment <= 1:
            raise ValueError("min_containment must be above 0 and at most 1.")

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_words, n_hit``, the matched ``items`` and the word ``spans`` they cover, for every row.

        Texts are searched in full, and null text has no words. Duplicate rows and rows with null or duplicate ids each
        get their own result. Other columns are ignored, and empty input produces no rows.
        """
        windows = self._windows()
        matches = self._occurrences(docs, windows)
        spans = matches.groupBy("key").agg(
            collect_set(struct("start", "stop")).alias("spans")
        )
        item_matches = (
            matches.select("key", "window")
            .distinct()
            .join(windows.select("window", "item_id"), "window")
        )
        items = item_matches.groupBy("key").agg(
            sort_array(collect_set("item_id")).alias("items")
        )
        n_words = or_default(
            regexp_count("text", lit(_MIXED_CASE_WORD_PATTERN)), 0
        ).cast("long")
        return (
            docs.select(document_key().alias("key"), n_words.alias("n_words"))
            .join(spans.join(items, "key"), "key", "left")
            .withColumns(
                {
                    "spans": merge_spans(or_default("spans", [])),
                    "items": or_default("items", []),
                }
            )
            .select(
                "key.doc_id",
                "n_words",
                total_span_length("spans").alias("n_hit"),
                "items",
                "spans",
            )
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Return the rows that match no benchmark window, preserving all columns and duplicates."""
        contaminated_keys = broadcast_if_small(
            self._occurrences(docs, self._windows()).select("key").distinct()
        )
        return unpack_rows(
            pack_rows(docs, key=document_key()).join(
                contaminated_keys, "key", "left_anti"
            )
        )

    def _windows(self) -> DataFrame:
        """Return distinct ``item_id, window, wanted`` rows: ``window`` is a window's hash and ``wanted`` its words."""
        items = self.benchmark.select("item_id", _extract_words().alias("words")).where(
            size("words") > 0
        )
        starts = sequence(
            lit(1), greatest(size("words") - self.window_words + 1, lit(1))
        )
        slices = explode(
            transform(starts, lambda start: F.slice("words", start, self.window_words))
        )
        windows = items.select("item_id", slices.alias("wanted")).distinct()
        return settle(
            windows.withColumn("window", unhex(sha1(array_join("wanted", " "))))
        )

    def _occurrences(self, docs: DataFrame, windows: DataFrame) -> DataFrame:
        """Return ``key, window, start, stop`` for each verified match, with offsets measured in words."""
        windows = windows.select("window", "wanted").distinct()
        candidates = self._candidates(docs, windows)
        (n_candidates,) = candidates.agg(or_default(F.sum(size("places")), 0)).first()
        candidate_spans = (
            docs.select(document_key().alias("key"), "text")
            .join(broadcast_if_small(candidates, n_candidates), "key")
            .select("key", _extract_words().alias("words"), "places")
            .select("key", "words", inline_outer("places"))
            .withColumn(
                "words", F.slice("words", col("start") + 1, col("stop") - col("start"))
            )
        )
        words = col("words")
        expected_words = col("wanted")
        width = self._width()
        matching_starts = F.filter(
            self._firsts(),
            lambda i: F.slice(words, i, width) == F.slice(expected_words, i, width),
        )
        verified = candidate_spans.join(windows, "window").where(
            size(matching_starts) >= self._needed(size(self._firsts()))
        )
        return settle(verified.select("key", "window", "start", "stop"))

    def _candidates(self, docs: DataFrame, windows: DataFrame) -> DataFrame:
        """Return the candidate spans (``places``) per ``key`` that match a prefix shingle and fit in the document."""
        hashes = transform(
            self._firsts(), lambda i: xxhash64(F.slice("wanted", i, self._width()))
        )
        shingles = windows.select(
            "window",
            size("wanted").alias("length"),
            self._width().alias("width"),
            posexplode(hashes).alias("offset", "shingle"),
        )
        shingle_matches = _find_shingle_matches(
            docs, settle(shingles.select("shingle", "width").distinct())
        )
        # Shingles absent from the corpus have a null count and sort first, so a prefix of only those matches nothing.
        shingles_by_frequency = sort_array(
            collect_list(struct("count", "shingle", "offset"))
        )
        prefixes = (
            shingles.join(shingle_matches.groupBy("shingle").count(), "shingle", "left")
            .groupBy("window", "length")
            .agg(
                F.slice(
                    shingles_by_frequency,
                    1,
                    (count("*") - self._needed(count("*")) + 1).cast("int"),
                ).alias("prefix")
            )
            .select("window", "length", inline("prefix"))
        )
        start = col("position") - col("offset")
        stop = start + col("length")
        in_bounds_matches = shingle_matches.join(prefixes, "shingle").where(
            (start >= 0) & (stop <= col("n_words"))
        )
        candidate_span = struct("window", start.alias("start"), stop.alias("stop"))
        return settle(
            in_bounds_matches.groupBy("key").agg(
                collect_set(candidate_span).alias("places")
            )
        )

    def _width(self) -> Column:
        """Return the shingle width, in words, for the window in the ``wanted`` column."""
        return least(size("wanted"), lit(self.shingle_words))

    def _firsts(self) -> Column:
        """Return the 1-based start index of each shingle in the ``wanted`` column."""
        return sequence(lit(1), size("wanted") - self._width() + 1)

    def _needed(self, n_shingles: Column) -> Column:
        return ceil(F.round(n_shingles * self.min_containment, 9))


def _extract_words() -> Column:
    lowercase_text = translate(
        or_default("text", ""), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0)


def _find_shingle_matches(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return ``key, n_words, position, shingle`` for every occurrence of the given shingles in the corpus."""
    counts_by_width = dict(shingles.groupBy("width").count().collect())
    corpus_shingles = (
        docs.select(document_key().alias("key"), _extract_words().alias("words"))
        .select(
            "key",
            "words",
            explode(lit(sorted(counts_by_width)).cast("array<int>")).alias("width"),
        )
        # posexplode_outer keeps Spark from tokenising each text a second time just to filter out empty arrays.
        .select(
            "key", "words", "width", posexplode_outer("words").alias("position", "word")
        )
        .withColumn(
            "shingle", xxhash64(F.slice("words", col("position") + 1, col("width")))
        )
        .select("key", size("words").alias("n_words"), "position", "shingle")
    )
    return settle(
        corpus_shingles.join(
            broadcast_if_small(shingles, sum(counts_by_width.values())),
            "shingle",
            "left_semi",
        )
    )

import random
from collections import Counter

from pyspark.sql.functions import col

from rateflow.llm.frames import merge_spans
from rateflow.llm.ordering import with_row_numbers, with_exclusive_prefix_sums
from tests.llm.corpora import to_multiset
from tests.support import make_dataframe


def test_row_numbers_and_prefix_sums_continue_across_blocks_with_skew_and_ties(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", "hot", None, "a", "z"]), rng.randrange(4))
        for _ in range(300)
    ]
    row_counts = Counter()
    totals = Counter()
    expected_row_numbers = []
    expected_totals = []
    for group, value in sorted(rows, key=lambda row: row[1]):
        expected_row_numbers.append((group, value, row_counts[group]))
        expected_totals.append((group, value, totals[group]))
        row_counts[group] += 1
        totals[group] += value
    df = make_dataframe(spark, "name string, value long", rows).repartition(5)
    assert to_multiset(
        with_row_numbers(df, ["name"], ["value"], "number")
    ) == to_multiset(expected_row_numbers)
    assert to_multiset(
        with_exclusive_prefix_sums(df, ["name"], ["value"], total="value")
    ) == to_multiset(expected_totals)


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    spans = [(30, 31), (0, 10), (2, 4), (10, 12), (13, 20), (13, 20)]
    df = make_dataframe(
        spark, "spans array<struct<start long, stop long>>", [(spans,), ([],)]
    )
    merged = [row[0] for row in df.select(merge_spans(col("spans"))).collect()]
    assert merged == [[(0, 12), (13, 20), (30, 31)], []]

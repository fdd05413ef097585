from collections import Counter
from itertools import accumulate, cycle

import numpy as np
import pytest

from rateflow.llm import queries
from rateflow.llm.curriculum import Curriculum
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text
from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def schedules(spark, **weights):
    return make_dataframe(
        spark, "source string, weights array<double>", list(weights.items())
    )


def size(text):
    return len((text or "").encode().split())


def reference_targets(rows):
    """Allocate 150% of the word count by weights 5, 2, 1, redistributing any excess over twice a source's size."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in sizes
            if s not in capped and scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }, sizes
        capped |= newly_capped


def assert_meets_targets(plan, rows):
    targets, sizes = reference_targets(rows)
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in plan
    ) == to_multiset((i, size(text), s) for i, text, s in rows)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_plan_meets_targets_and_matches_mix_on_edge_cases_across_partitionings(spark):
    rows = [
        (*row, source)
        for row, source in zip(
            make_edge_case_rows(3000), cycle(["b", "b", None, "Z", "é"])
        )
    ]
    rows += [(9, "the same row", "hot")] * 200 + [
        (100 + i, generate_text(i, 90), "hot") for i in range(99)
    ]
    rows += [(10, None, "empty"), (9, "the same row", "b")]
    docs = documents(spark, rows, DOCUMENTS_SCHEMA)
    curriculum = queries.curriculum(docs)
    plan = curriculum.plan(docs).collect()
    assert_meets_targets(plan, rows)
    mixed = curriculum.mix(docs.coalesce(1)).collect()
    expected = [
        (row.doc_id, row.source, *copy)
        for row in plan
        for copy in zip((0, 1), row.positions, row.starts)
    ]
    offsets = accumulate((size(row.text) for row in mixed), initial=0)
    assert to_multiset(
        (row.doc_id, row.source, row.epoch, row.position, offset)
        for row, offset in zip(mixed, offsets)
    ) == to_multiset(expected)
    assert [row.position for row in mixed] == sorted(row.position for row in mixed)
    assert {row.key for row in mixed} == {"extra"}


def test_cumulative_word_counts_match_schedule_integrals(spark):
    weights = {
        "fading": [4.0, 0.0],
        "pausing": [1.0, 0.0, 0.0, 5.0],
        "level": [1.0],
        "unwanted": [0.0],
    }
    rows = [
        (i, "five words in each text", source)
        for source in [*weights, "unlisted"]
        for i in range(200)
    ]
    curriculum = Curriculum(schedules(spark, **weights), volume=0.8, max_epochs=3)
    mixed = curriculum.mix(documents(spark, rows, DOCUMENTS_SCHEMA)).collect()
    assert Counter(row.source for row in mixed) == {
        "fading": 400,
        "pausing": 200,
        "level": 200,
    }
    for progress in (0.1, 0.3, 0.5, 0.7, 0.9):
        for source, schedule in weights.items():
            area = (
                np.interp(
                    np.linspace(0, progress, 10_001),
                    np.linspace(0, 1, len(schedule)),
                    schedule,
                ).mean()
                * progress
            )
            doc_count = sum(
                row.source == source and row.position <= progress for row in mixed
            )
            assert doc_count == pytest.approx(200 * area, abs=0.6)


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="Weights must be"):
        Curriculum(schedules(spark, web=[1.0, -1.0])).plan(
            documents(spark, [(1, "text", "web")], DOCUMENTS_SCHEMA)
        )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], DOCUMENTS_SCHEMA)
    assert queries.curriculum(docs).mix(docs).count() == 0


def test_curriculum_mix_query_meets_targets(spark, sample):
    rows = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_meets_targets(queries.curriculum_mix(spark, sample).collect(), rows)

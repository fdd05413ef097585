import numpy as np
import pytest
from pyspark.sql.functions import lit

from rateflow.llm import queries
from rateflow.llm.network import train_network
from rateflow.llm.quality import fit_quality_model
from rateflow.llm.word_vectors import learn_word_vectors, pool_word_vectors
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text
from tests.support import arrow_table, make_dataframe

LABELS_SCHEMA = "doc_id long, quality int, text string"


def generate_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    return generate_text(seed, 60).replace(" ", ("### ", " | ", "!! ")[seed % 3])


def test_words_in_same_context_get_similar_vectors_regardless_of_partitioning(spark):
    templates = {
        "cat": "my small {} sleeps here",
        "dog": "my small {} sleeps here",
        "tax": "pay the {} by May",
    }
    docs = documents(
        spark,
        [
            (i, text.format(word))
            for i, (word, text) in enumerate([*templates.items()] * 5)
        ],
    )
    vectors = learn_word_vectors(docs)
    cat, dog, tax = pool_word_vectors(
        arrow_table("word binary", [(word,) for word in templates])["word"], vectors
    )[:, :64]
    assert cat @ dog == pytest.approx(1)
    assert cat @ tax < 0.5
    assert np.array_equal(vectors, learn_word_vectors(docs.coalesce(1)))


def test_network_learns_nonlinear_boundary_and_is_calibrated_under_label_noise():
    rng = np.random.default_rng(0)
    features = rng.choice([-1.0, 1.0], (8000, 2)) + rng.normal(0, 0.1, (8000, 2))
    true_labels = features[:, 0] * features[:, 1] > 0
    noisy_labels = (true_labels ^ (rng.random(8000) < 0.2)).astype(float)
    probabilities = train_network(features[:4000], noisy_labels[:4000]).probabilities(
        features[4000:]
    )
    assert ((probabilities > 0.5) == true_labels[4000:]).mean() > 0.99
    assert probabilities[true_labels[4000:]].mean() == pytest.approx(0.8, abs=0.03)


def test_rejects_unseen_corrupted_text_and_handles_edge_case_rows_and_labels(spark):
    train_rows = [
        (100 + i, generate_corrupted_text(i) if i % 2 else generate_text(i, 60))
        for i in range(120)
    ]
    labels = [(doc_id, 1 - doc_id % 2, "extra") for doc_id, _ in train_rows] * 2
    labels += [
        (None, 1, None),
        (3, None, None),
        (4, 7, None),
        (5, 0, None),
        (5, 1, None),
        (999, 0, None),
    ]
    mostly_corrupted = generate_text(0, 300) + " ".join(
        generate_corrupted_text(i) for i in range(900)
    )
    docs = documents(
        spark,
        [
            *train_rows,
            *make_edge_case_rows(),
            (50, generate_text(500, 60)),
            (51, generate_corrupted_text(501)),
            (52, mostly_corrupted),
        ],
    )
    model = fit_quality_model(
        docs, make_dataframe(spark, LABELS_SCHEMA, labels), max_examples=100
    )
    scores = docs.select("doc_id", model.score()).collect()
    score_by_id = dict(scores)
    assert all(0 <= score <= 1 for _, score in scores)
    assert (
        score_by_id[50] > 0.9
        and score_by_id[8] > 0.9
        and score_by_id[51] < 0.1
        and score_by_id[52] < 0.5
    )
    assert score_by_id[0] == score_by_id[1] == score_by_id[2]
    filtered_df = model.keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [doc_id] for doc_id, score in scores if score >= 0.5
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_score_defaults_to_one_half_without_labels(spark, rows):
    model = fit_quality_model(
        documents(spark, rows), make_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert spark.range(1).select(model.score(lit("any text"))).first()[0] == 0.5
    assert model.keep_good(documents(spark, rows)).count() == len(rows)


def test_quality_scores_query_predicts_held_out_labels(spark, sample):
    scores = queries.quality_scores(spark, sample)
    rows = scores.join(
        queries.read_table(spark, sample, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == queries.read_table(spark, sample, "documents").count()
    held_out = np.array(
        [
            (row.quality, row.score)
            for row in rows
            if row.held_out and row.quality is not None
        ]
    )
    assert ((held_out[:, 1] >= 0.5) == held_out[:, 0]).mean() > 0.93
    assert ((held_out[:, 1] - held_out[:, 0]) ** 2).mean() < held_out[:, 0].var() / 2

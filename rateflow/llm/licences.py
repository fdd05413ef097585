"""Licence notice detection with a trained paragraph classifier, using only built-in Spark expressions.

A multinomial logistic regression over word unigrams and bigrams classifies each paragraph as a licence family or
``unknown``. The temperature and the ``unknown`` bias are calibrated on held-out paragraphs. A prediction is
confirmed if the paragraph also contains most bigrams of one of that family's templates. Paragraphs are scored
within their row, using weights embedded in the query plan as literals, so a scan needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    avg,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rateflow.functions.columns import let, or_default
from rateflow.llm.frames import typed_lit, pack_rows, settle, unpack_rows
from rateflow.llm.licence_texts import HARD_NEGATIVES, TEMPLATES

UNKNOWN = "unknown"

# Split only at blank lines or at line breaks that end a sentence, so line-wrapped notices stay in one paragraph.
_PARAGRAPH_END_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
_AUGMENTATIONS_PER_EXAMPLE = 40
_MAX_SAMPLED_CHARACTERS = 2000
_TEMPERATURES = (0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0, 3.0)
_UNKNOWN_BIAS_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenceModel:
    """Paragraph-level licence classifier.

    ``weights`` maps each n-gram hash in the vocabulary to its per-class weights. Class 0 is ``unknown``.
    ``templates`` holds the bigram hashes of each template, grouped by class.
    """

    classes: list[str]
    weights: dict[int, list[float]]
    biases: list[float]
    templates: list[list[list[int]]]
    temperature: float = 1.0

    def scan(self, docs: DataFrame, min_similarity: float = 0.6) -> DataFrame:
        """Add ``findings`` and ``licences`` (the sorted, distinct families of the confirmed findings).

        A finding is a paragraph classified as a licence family, with fields ``paragraph`` (zero-based), ``family,
        probability, similarity, confirmed``. Ties resolve to the lowest class index, which favours ``unknown``.
        Paragraphs are never truncated, and null or empty text has no findings. Rows are scored independently,
        regardless of id, and other columns are preserved. Empty input produces empty output.
        """
        predictions = transform(
            _split_paragraphs(),
            lambda paragraph, index: self._judge(paragraph, index, min_similarity),
        )
        packed = pack_rows(docs, findings=array_compact(predictions))
        confirmed = F.filter("findings", lambda finding: finding["confirmed"])["family"]
        return unpack_rows(
            packed.withColumn("licences", sort_array(array_distinct(confirmed))),
            "licences",
            "findings",
        )

    def logits(self, ngrams: Column) -> Column:
        """Return the uncalibrated per-class logits for an array of n-gram hashes, ignoring duplicates."""
        # Spark map lookups are linear scans, so store the weights in many small hash buckets instead.
        num_buckets = 2 * len(self.weights) + 1
        hashes, weights = [[] for _ in range(num_buckets)], [
            [] for _ in range(num_buckets)
        ]
        for ngram, class_weights in self.weights.items():
            hashes[ngram % num_buckets].append(ngram)
            weights[ngram % num_buckets].append(class_weights)
        hashes, weights = typed_lit(hashes, "array<array<long>>"), typed_lit(
            weights, "array<array<array<double>>>"
        )

        def add_weights(acc: Column, ngram: Column) -> Column:
            bucket = pmod(ngram, lit(num_buckets))
            return zip_with(
                acc,
                weights[bucket][array_position(hashes[bucket], ngram) - 1],
                lambda a, b: a + b,
            )

        known_ngrams = F.filter(
            ngrams,
            lambda ngram: array_contains(hashes[pmod(ngram, lit(num_buckets))], ngram),
        )
        return aggregate(
            array_distinct(known_ngrams),
            typed_lit(self.biases, "array<double>"),
            add_weights,
        )

    def _judge(
        self, paragraph: Column, paragraph_index: Column, min_similarity: float
    ) -> Column:
        """Classify a paragraph and return its finding, or null if the predicted class is ``unknown``."""

        def build_finding(ngrams: Column, logits: Column) -> Column:
            predicted_class = array_position(logits, array_max(logits)) - 1
            templates = typed_lit(self.templates, "array<array<array<long>>>")[
                predicted_class
            ]
            finding = let(
                _max_containment(templates, ngrams),
                lambda similarity: struct(
                    paragraph_index.alias("paragraph"),
                    lit(self.classes)[predicted_class].alias("family"),
                    _softmax_probability(
                        logits, predicted_class, lit(self.temperature)
                    ).alias("probability"),
                    similarity.alias("similarity"),
                    (similarity >= min_similarity).alias("confirmed"),
                ),
            )
            return when(predicted_class > 0, finding)

        return let(
            _hash_ngrams(paragraph),
            lambda ngrams: let(
                self.logits(ngrams), lambda logits: build_finding(ngrams, logits)
            ),
        )


def fit_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_paragraphs: int = 2000,
) -> LicenceModel:
    """Train a classifier to distinguish the templates from hard negatives and paragraphs sampled from ``docs``.

    Each template must have at least two words, and the template n-grams form the vocabulary. Up to ``max_paragraphs``
    short paragraphs are sampled by hash and labelled ``unknown``, excluding those similar to a template. If ``docs``
    is empty, ``unknown`` is learned from the hard negatives alone. A fifth of the examples is held out for calibration.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *sorted(templates)]
    texts_by_class = [HARD_NEGATIVES, *(templates[family] for family in classes[1:])]
    records = [
        {"label": label, "text": text}
        for label, texts in enumerate(texts_by_class)
        for text in texts
    ]
    base_examples = spark.range(1, numPartitions=1).select(
        inline(typed_lit(records, "array<struct<label int, text string>>"))
    )
    ngrams = _hash_ngrams(col("text")).alias("ngrams")
    notices = (
        base_examples.where("label > 0")
        .select("label", ngrams, let(_extract_words(col("text")), _hash_bigrams))
        .collect()
    )
    vocabulary = sorted({ngram for notice in notices for ngram in notice.ngrams})
    bigrams = [
        [sorted(set(hashes)) for label, _, hashes in notices if label == index]
        for index in range(len(classes))
    ]

    negatives = _sample_paragraphs(docs, max_paragraphs).select(
        lit(0).alias("label"), ngrams, "lot"
    )
    all_bigrams = flatten(typed_lit(bigrams, "array<array<array<long>>>"))
    similarity = let(
        col("ngrams"), lambda hashes: _max_containment(all_bigrams, hashes)
    )
    examples = (
        _augment_examples(base_examples)
        .select("label", ngrams, "lot")
        .unionByName(negatives.where(similarity < 0.5))
    )
    examples = settle(examples.repartition(1).sortWithinPartitions("lot", "ngrams"))
    is_held_out = pmod(xxhash64("lot"), lit(5)) == 0

    vectorizer = CountVectorizerModel.from_vocabulary(
        [*map(str, vocabulary)], "terms", "features", binary=True
    )
    training = examples.where(~is_held_out).withColumn(
        "terms", col("ngrams").cast("array<string>")
    )
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    fitted = regression.fit(vectorizer.transform(training))
    weights = dict(
        zip(vocabulary, fitted.coefficientMatrix.toArray().T.round(3).tolist())
    )
    model = LicenceModel(
        classes, weights, fitted.interceptVector.toArray().round(3).tolist(), bigrams
    )
    return _calibrate_model(model, examples.where(is_held_out))


def _calibrate_model(model: LicenceModel, examples: DataFrame) -> LicenceModel:
    """Return a copy of the model with the temperature and ``unknown`` bias grid-searched to minimise log loss."""
    shifted_logits = transform(
        "logits",
        lambda logit, index: when(index == 0, logit + col("shift")).otherwise(logit),
    )
    best = (
        examples.select("label", model.logits(col("ngrams")).alias("logits"))
        .withColumn("temperature", explode(lit([*_TEMPERATURES])))
        .withColumn("shift", explode(lit([*_UNKNOWN_BIAS_OFFSETS])))
        .withColumn("logits", shifted_logits)
        .groupBy("temperature", "shift")
        .agg(
            avg(
                -log(
                    _softmax_probability(
                        col("logits"), col("label"), col("temperature")
                    )
                )
            ).alias("loss")
        )
        .orderBy("loss", "temperature", "shift")
        .first()
    )
    return replace(
        model,
        biases=[model.biases[0] + best["shift"], *model.biases[1:]],
        temperature=best["temperature"],
    )


def _sample_paragraphs(docs: DataFrame, max_paragraphs: int) -> DataFrame:
    hashed_docs = docs.select(
        xxhash64("doc_id", "text").alias("lot"), _split_paragraphs().alias("paragraphs")
    )
    sampled = F.slice(
        "paragraphs", (pmod("lot", size("paragraphs")) + 1).cast("int"), 1
    )
    candidates = hashed_docs.select("lot", explode_outer(sampled).alias("text")).where(
        length("text") <= _MAX_SAMPLED_CHARACTERS
    )
    return candidates.orderBy("lot").limit(max_paragraphs)


def _augment_examples(examples: DataFrame) -> DataFrame:
    """Generate variants of each ``label, text`` row by word dropout, prepending a hard negative to about half."""
    variants = examples.withColumn(
        "variant", explode(sequence(lit(1), lit(_AUGMENTATIONS_PER_EXAMPLE)))
    )
    variant_hash = xxhash64("text", "variant")
    words = F.filter(
        split("text", " "),
        lambda _, index: pmod(xxhash64(variant_hash, index), lit(12)) > 0,
    )
    context = get(
        lit([*HARD_NEGATIVES]),
        pmod(variant_hash, lit(2 * len(HARD_NEGATIVES))).cast("int"),
    )
    return variants.select(
        "label", concat_ws(" ", context, words).alias("text"), variant_hash.alias("lot")
    )


def _split_paragraphs() -> Column:
    return split(or_default("text", ""), _PARAGRAPH_END_PATTERN)


def _extract_words(paragraph: Column) -> Column:
    """Extract lowercase alphanumeric tokens that start with a letter, normalising "licence" to "license"."""
    normalised = F.replace(lower(paragraph), lit("licenc"), lit("licens"))
    return regexp_extract_all(
        normalised, lit(r"[a-z\xC0-\x{1FFF}][a-z0-9\xC0-\x{1FFF}]*"), 0
    )


def _hash_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return transform(
        next_words, lambda next_word, index: xxhash64(words[index], next_word)
    )


def _hash_ngrams(paragraph: Column) -> Column:
    return let(
        _extract_words(paragraph),
        lambda words: concat(
            transform(words, lambda w: xxhash64(w)), _hash_bigrams(words)
        ),
    )


def _max_containment(templates: Column, ngrams: Column) -> Column:
    """Return the largest fraction of any template's bigrams contained in ``ngrams``."""
    return array_max(
        transform(
            templates,
            lambda bigrams: size(array_intersect(bigrams, ngrams)) / size(bigrams),
        )
    )


def _softmax_probability(logits: Column, index: Column, temperature: Column) -> Column:
    return 1 / aggregate(
        logits,
        lit(0.0),
        lambda acc, logit: acc + exp((logit - logits[index]) / temperature),
    )

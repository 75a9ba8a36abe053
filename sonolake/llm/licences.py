"""Licence detection with a trained paragraph classifier, using only DataFrame operations.

A multinomial logistic regression over word unigrams and bigrams predicts each paragraph's licence family, or
``unknown``. A prediction is confirmed only if the paragraph also contains most of one of that family's templates.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass, replace
from itertools import pairwise, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonolake.functions.columns import evaluate_once, let
from sonolake.llm.columns import text_or_empty, uniform
from sonolake.llm.licence_texts import (
    CLAUSE_FRAMES,
    CLAUSES,
    NAMES,
    NOTICE_FRAMES,
    OTHER_SENTENCES,
)
from sonolake.scratch import ScratchDir

UNKNOWN = "unknown"
CLASSES = [UNKNOWN, *sorted(NAMES.keys() | CLAUSES.keys())]
# A line starting with a lowercase letter, optionally after comment markers, continues the previous paragraph.
_PARAGRAPH_BREAK = r"\n(?![\x20\t#*/;]{0,16}\p{Ll})"
_VARIANTS = 6
_TEMPERATURES = [0.5, 0.7, 1.0, 1.4, 2.0, 3.0]
_UNKNOWN_OFFSETS = [step / 2 for step in range(-4, 7)]


@dataclass(frozen=True)
class LicenceModel:
    """Fitted classifier parameters, with one weight per n-gram for each of ``CLASSES``.

    Model size is bounded by the built-in reference texts and does not grow with the corpus.
    """

    weights: dict[str, list[float]]
    intercepts: list[float]
    temperature: float = 1.0
    unknown_offset: float = 0.0
    held_out_accuracy: float | None = None


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a large nested literal in a single call by parsing it from JSON."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _bigrams(text: str) -> list[str]:
    return [" ".join(pair) for pair in pairwise(_words(text))]


def _build_labelled_sentences() -> list[dict]:
    notices = [
        (family, fmt.format(name))
        for family in NAMES
        for name in NAMES[family]
        for fmt in NOTICE_FRAMES
    ]
    clauses = [
        (family, fmt.format(text))
        for family in CLAUSES
        for text in CLAUSES[family]
        for fmt in CLAUSE_FRAMES
    ]
    negatives = [
        (UNKNOWN, fmt.format(text)) for text in OTHER_SENTENCES for fmt in CLAUSE_FRAMES
    ]
    unnamed = [
        (UNKNOWN, fmt.format(name))
        for name in ("", "other License")
        for fmt in NOTICE_FRAMES[:-1]
    ]
    return [
        {"label": CLASSES.index(family), "text": text}
        for family, text in notices + clauses + negatives + unnamed
    ]


def _known_ngrams(paragraph: Column, vocabulary: list[str]) -> Column:
    """Return a paragraph's distinct in-vocabulary words and the bigrams formed by adjacent ones."""
    unigrams = [ngram for ngram in vocabulary if " " not in ngram]
    known_words = F.transform(
        F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"),
        lambda word: F.when(word.isin(unigrams), word),
    )

    def with_bigrams(words: Column) -> Column:
        def build_bigram(word: Column, index: Column) -> Column:
            return F.when(
                word.isNotNull(), F.concat(word, F.lit(" "), F.get(words, index + 1))
            )

        return F.array_compact(F.array_union(words, F.transform(words, build_bigram)))

    return let(known_words, with_bigrams)


def _logits(ngrams: Column, model: LicenceModel) -> Column:
    """Compute per-class logits. Spark map lookups are linear scans, so weights are hash-bucketed into small maps."""
    buckets: list[dict[str, list[float]]] = [{} for _ in model.weights]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
    lookup = _nested_literal(buckets, "array<map<string, array<double>>>")
    weight_rows = F.transform(
        ngrams,
        lambda ngram: lookup[
            (F.crc32(ngram.cast("binary")) % len(buckets)).cast("int")
        ][ngram],
    )
    intercepts = _nested_literal(model.intercepts, "array<double>")
    return F.aggregate(
        F.array_compact(weight_rows),
        intercepts,
        lambda acc, row: F.zip_with(acc, row, lambda a, b: a + b),
    )


def _probabilities(
    logits: Column, temperature: Column | float, unknown_offset: Column | float
) -> Column:
    def exponentiate(scaled: Column) -> Column:
        return let(
            F.array_max(scaled),
            lambda max_logit: F.transform(
                scaled, lambda logit: F.exp(logit - max_logit)
            ),
        )

    def normalise(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    def calibrate(logit: Column, label: Column) -> Column:
        return logit / temperature + F.when(label == 0, unknown_offset).otherwise(0.0)

    return let(let(F.transform(logits, calibrate), exponentiate), normalise)


def _template_overlap(ngrams: Column, label: Column) -> Column:
    """Return the fraction of template bigrams found in ``ngrams`` for the family's best-matching template."""
    texts = [NAMES.get(family, []) + CLAUSES.get(family, []) for family in CLASSES]
    templates = [
        [sorted(set(_bigrams(text) or _words(text))) for text in family_texts]
        for family_texts in texts
    ]
    family_templates = _nested_literal(templates, "array<array<array<string>>>")[label]
    return F.array_max(
        F.transform(
            family_templates,
            lambda template: F.size(F.array_intersect(template, ngrams))
            / F.size(template),
        )
    )


def _sample_negative_paragraphs(
    docs: DataFrame, vocabulary: list[str], sample_rows: int
) -> DataFrame:
    """Return the n-grams of one paragraph per sampled text, numbered from 0, excluding any that resemble a template.

    Texts are downsampled map-side to about twice the sample size, so no task receives more than that.
    """
    paragraph = let(
        F.split("text", _PARAGRAPH_BREAK),
        lambda parts: parts[F.pmod(F.hash("draw"), F.size(parts))],
    )
    draws_df = docs.select(
        text_or_empty().alias("text"),
        uniform(F.col("doc_id"), F.col("text")).alias("draw"),
    )
    sample_df = (
        draws_df.filter(F.col("draw") * docs.count() < 2 * sample_rows)
        .orderBy("draw")
        .limit(sample_rows)
    )
    ngrams_df = sample_df.select(
        "draw", evaluate_once(_known_ngrams(paragraph, vocabulary)).alias("ordinary")
    )
    family_labels = F.sequence(F.lit(1), F.lit(len(CLASSES) - 1))
    negatives_df = ngrams_df.filter(
        ~F.exists(
            family_labels,
            lambda label: _template_overlap(F.col("ordinary"), label) >= 0.5,
        )
    )
    return negatives_df.select(
        (F.row_number().over(Window.orderBy("draw")) - 1).alias("number"), "ordinary"
    )


def _build_training_examples(
    docs: DataFrame, vocabulary: list[str], sample_rows: int, scratch: ScratchDir
) -> DataFrame:
    """Augment the labelled sentences with n-gram dropout and corpus text, and add that text as negative examples."""
    negatives_df = scratch.keep(
        _sample_negative_paragraphs(docs, vocabulary, sample_rows)
    )
    sentences = _nested_literal(
        _build_labelled_sentences(), "array<struct<label: int, text: string>>"
    )
    variant, text = F.col("variant"), F.col("text")
    retained_ngrams = F.filter(
        "whole", lambda ngram: (variant < 4) | (uniform(text, variant, ngram) > 0.15)
    )
    join_key = F.when(
        variant % 2 == 1, F.pmod(F.xxhash64(text, variant), F.lit(sample_rows))
    )
    augmented_df = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(F.inline(sentences))
        .withColumn("whole", _known_ngrams(text, vocabulary))
        .withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS - 1))))
        .join(F.broadcast(negatives_df), join_key == F.col("number"), "left")
        .select(
            "label",
            F.array_union(retained_ngrams, F.coalesce("ordinary", F.array())),
            uniform(text) < 0.2,
        )
    )
    unknown_df = negatives_df.select(F.lit(0), "ordinary", F.col("number") % 5 == 0)
    return scratch.keep(
        augmented_df.union(unknown_df).toDF("label", "ngrams", "held_out").coalesce(1)
    )


def _calibrate_model(model: LicenceModel, held_out_df: DataFrame) -> LicenceModel:
    """Grid-search the temperature and unknown-class offset that minimise log loss on held-out examples."""
    grid = [
        {"temperature": t, "unknown_offset": offset}
        for t, offset in product(_TEMPERATURES, _UNKNOWN_OFFSETS)
    ]
    trials_df = held_out_df.select(
        "label", evaluate_once(_logits(F.col("ngrams"), model)).alias("logits")
    ).select(
        "*",
        F.inline(
            _nested_literal(
                grid, "array<struct<temperature: double, unknown_offset: double>>"
            )
        ),
    )
    probabilities = _probabilities(
        F.col("logits"), F.col("temperature"), F.col("unknown_offset")
    )
    label_prob = F.col("chances")[F.col("label")]
    best = (
        trials_df.withColumn("chances", probabilities)
        .groupBy("temperature", "unknown_offset")
        .agg(
            F.avg(-F.log(label_prob)).alias("loss"),
            F.avg((label_prob == F.array_max("chances")).cast("int")).alias("accuracy"),
        )
        .orderBy("loss", "temperature", "unknown_offset")
        .first()
    )
    return replace(
        model,
        temperature=best.temperature,
        unknown_offset=best.unknown_offset,
        held_out_accuracy=best.accuracy,
    )


def fit_licence_model(
    docs: DataFrame, scratch: ScratchDir, sample_rows: int = 2000
) -> LicenceModel:
    """Fit the classifier on ``licence_texts`` plus one negative paragraph from each of at most ``sample_rows`` texts.

    About 20% of examples are held out to calibrate probabilities. If ``docs`` is empty, only ``licence_texts`` is used.
    """
    vocabulary = sorted(
        {
            ngram
            for row in _build_labelled_sentences()
            for ngram in _words(row["text"]) + _bigrams(row["text"])
        }
    )
    examples_df = _build_training_examples(docs, vocabulary, sample_rows, scratch)
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, maxIter=40
    )
    lr_model = estimator.fit(vectorizer.transform(examples_df.filter("NOT held_out")))
    weights = dict(
        zip(vocabulary, lr_model.coefficientMatrix.toArray().T.round(3).tolist())
    )
    return _calibrate_model(
        LicenceModel(weights, lr_model.interceptVector.toArray().tolist()),
        examples_df.filter("held_out"),
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_overlap: float = 0.7,
) -> DataFrame:
    """Classify every paragraph of each text and add ``findings``, ``licences`` and ``licence``, without a shuffle.

    A finding is a paragraph (0-indexed) whose top class is a licence ``family`` with a ``probability`` of at least
    ``min_probability``. It is ``confirmed`` if its ``template_overlap`` is at least ``min_overlap``. ``licences``
    lists the confirmed families in order of first appearance, and ``licence`` is the first of them, or ``unknown``.
    Ties between classes are broken by their order in ``CLASSES``.

    Null and empty texts have no findings. Rows are classified independently, so null ids and duplicate rows are
    allowed. Runtime is linear in text length. Empty input returns an empty DataFrame.
    """

    def build_finding(index: Column, ngrams: Column, probabilities: Column) -> Column:
        probability = F.array_max(probabilities)
        label = (F.array_position(probabilities, probability) - 1).cast("int")

        def to_struct(overlap: Column) -> Column:
            return F.struct(
                index.alias("paragraph"),
                F.lit(CLASSES)[label].alias("family"),
                probability.alias("probability"),
                overlap.alias("template_overlap"),
                (overlap >= min_overlap).alias("confirmed"),
            )

        return F.when(
            (label > 0) & (probability >= min_probability),
            let(_template_overlap(ngrams, label), to_struct),
        )

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def classify_ngrams(ngrams: Column) -> Column:
            probabilities = _probabilities(
                _logits(ngrams, model), model.temperature, model.unknown_offset
            )
            return let(probabilities, lambda probs: build_finding(index, ngrams, probs))

        return let(_known_ngrams(paragraph, list(model.weights)), classify_ngrams)

    findings = F.array_compact(
        F.transform(F.split(text_or_empty(), _PARAGRAPH_BREAK), classify_paragraph)
    )
    licences = F.array_distinct(
        F.filter("findings", lambda finding: finding["confirmed"])["family"]
    )
    return docs.withColumn("findings", evaluate_once(findings)).withColumns(
        {
            "licences": licences,
            "licence": F.coalesce(F.get(licences, 0), F.lit(UNKNOWN)),
        }
    )

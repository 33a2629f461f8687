"""Document quality scoring with co-training (Blum and Mitchell, COLT 1998).

One classifier uses only text statistics, the other only page metadata. Each round, both score all
unlabelled documents and pass their most confident predictions to the other as pseudo-labels. Each
view is calibrated on labelled documents held out from both, so an uninformative view is never
confident and produces no pseudo-labels. The final score sums the log-odds evidence of both views.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import to_list_array, sliced_udf
from duebook.llm.corpus import document_key, sanitize_text
from duebook.llm.labels import MAX_EXAMPLES, sample_labelled_rows
from duebook.llm.scratch import MaterializeFunction, scratch_tables, materialize_result
from duebook.llm.stop_words import STOP_WORDS
from duebook.llm.words import Words, count_characters, split_normalized_words
from duebook.session import run_concurrently

TEXT, METADATA = "text", "metadata"

_OTHER_VIEW = {TEXT: METADATA, METADATA: TEXT}
_NUM_METADATA_FEATURES = 1 << 16
_CALIBRATION_SHARE = 4
_MIN_EVIDENCE = 1.0


@dataclass(frozen=True)
class CoTrainingConfig:
    """Limits on each view's training data.

    A view trains on at most ``max_examples`` labelled documents. Each round adds the other view's
    top ``per_round`` pseudo-labels, which must reach ``confidence`` and clearly beat the base rate.
    """

    rounds: int = 3
    per_round: int = 2000
    confidence: float = 0.9
    max_examples: int = MAX_EXAMPLES


@dataclass(frozen=True)
class _ViewClassifier:
    """A single-view classifier with a linear calibration from its logit to log-odds evidence."""

    name: str
    model: Model
    slope: float = 1.0
    intercept: float = 0.0

    def weigh(self, df: DataFrame) -> DataFrame:
        """Add ``<name>_evidence``, this view's contribution to the log-odds of good quality."""
        positive_prob = vector_to_array("probability")[1]
        evidence = (
            F.log((positive_prob + 0.01) / (1.01 - positive_prob)) * self.slope
            + self.intercept
        )
        predictions = self.model.transform(df)
        return predictions.select(*df.columns, evidence.alias(f"{self.name}_evidence"))


def page_metadata() -> list[Column]:
    """Return source, language, their feature cross and the log2 bucket of the reported length."""
    length_bucket = F.floor(F.log2(F.col("n_chars").cast("double") + 1))
    return [
        F.col("source"),
        F.col("lang"),
        F.concat_ws("/", "source", "lang"),
        length_bucket,
    ]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] | None = None,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that ``labels.quality`` is 1.

    ``text_score`` and ``metadata_score`` are the single-view scores. ``metadata`` lists categorical
    features and defaults to :func:`page_metadata`; null is treated as its own category. If the
    training labels contain only one class, all scores equal that class. With no training labels,
    all scores are 1, since there is no evidence against any document.
    """
    views = materialize_result(
        _build_feature_views(docs, page_metadata() if metadata is None else metadata),
        "quality-views",
    )
    with scratch_tables(docs.sparkSession, "quality") as materialize:
        sample = sample_labelled_rows(views, labels, "quality", config.max_examples)
        examples = materialize(sample.repartition(1), "examples")
        is_calibration = F.pmod("key.text_hash", _CALIBRATION_SHARE) == 0
        seed_examples = examples.filter(~is_calibration)
        calibration = examples.filter(is_calibration)
        positive_rate = seed_examples.agg(
            F.coalesce(F.avg("label"), F.lit(1.0))
        ).first()[0]
        if positive_rate in (0, 1):
            score_cols = ("score", "text_score", "metadata_score")
            return views.select(
                "key.doc_id", *(F.lit(positive_rate).alias(name) for name in score_cols)
            )
        classifiers = _co_train(
            _exclude_known_texts(views, examples),
            seed_examples,
            calibration,
            positive_rate,
            config,
            materialize,
        )
    text_evidence = F.col("text_evidence")
    metadata_evidence = F.col("metadata_evidence")
    return (
        classifiers[METADATA]
        .weigh(classifiers[TEXT].weigh(views))
        .select(
            "key.doc_id",
            _posterior_probability(
                text_evidence + metadata_evidence, positive_rate
            ).alias("score"),
            _posterior_probability(text_evidence, positive_rate).alias("text_score"),
            _posterior_probability(metadata_evidence, positive_rate).alias(
                "metadata_score"
            ),
        )
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute log word count and per-word rates of stop words, symbols, capitals and repetition."""
    words = split_normalized_words(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    hashes = words.hashes()
    bigram_starts, text_indices = words.windows(2)
    symbols = "".join(sorted(set(punctuation) - set(".,")))
    counts = [
        words.count_marked(pc.is_in(words.strings, pa.array(sorted(STOP_WORDS)))),
        words.counts - words.count_distinct(hashes),
        np.bincount(
            text_indices[hashes[bigram_starts] == hashes[bigram_starts + 1]],
            minlength=len(texts),
        ),
        pc.utf8_length(texts).to_numpy(),
        *(
            count_characters(texts, charset)
            for charset in (ascii_uppercase, digits, symbols, ".")
        ),
        lines.counts,
        lines.counts - lines.count_distinct(lines.hashes()),
    ]
    rates = np.array(counts) / np.maximum(words.counts, 1)
    return np.column_stack([np.log1p(words.counts), *rates])


def _build_feature_views(docs: DataFrame, metadata: Sequence[Column]) -> DataFrame:
    def extract_text_features(texts: pa.Array) -> pa.Array:
        stats = text_statistics(texts)
        return to_list_array(stats.ravel(), np.arange(len(stats) + 1) * stats.shape[1])

    metadata_tokens = [
        F.concat_ws("=", F.lit(i), column.cast("string"))
        for i, column in enumerate(metadata)
    ]
    features = docs.select(
        document_key().alias("key"),
        array_to_vector(
            sliced_udf(extract_text_features, "array<double>")(sanitize_text())
        ).alias(TEXT),
        F.array(*metadata_tokens).cast("array<string>").alias("facts"),
    )
    hashing_tf = HashingTF(
        inputCol="facts", outputCol=METADATA, numFeatures=_NUM_METADATA_FEATURES
    )
    return hashing_tf.transform(features).drop("facts")


def _co_train(
    unlabelled: DataFrame,
    seed_examples: DataFrame,
    calibration: DataFrame,
    positive_rate: float,
    config: CoTrainingConfig,
    materialize: MaterializeFunction,
) -> dict[str, _ViewClassifier]:
    spark = seed_examples.sparkSession
    training_sets = dict.fromkeys(_OTHER_VIEW, seed_examples)

    def fit_views(names: Sequence[str]) -> dict[str, _ViewClassifier]:
        fit_tasks = [
            partial(_fit_calibrated_view, name, training_sets[name], calibration)
            for name in names
        ]
        return dict(zip(names, run_concurrently(spark, fit_tasks)))

    classifiers = fit_views(list(training_sets))
    for round_index in range(config.rounds):
        updated_views = []
        for teacher, student in _OTHER_VIEW.items():
            unseen = _exclude_known_texts(unlabelled, training_sets[student])
            most_confident = _select_pseudo_labels(
                classifiers[teacher], unseen, positive_rate, config
            )
            pseudo_labels = materialize(
                most_confident, f"{teacher}-verdicts-{round_index}"
            )
            if not pseudo_labels.isEmpty():
                training_sets[student] = training_sets[student].unionByName(
                    pseudo_labels
                )
                updated_views.append(student)
        if not updated_views:
            break
        classifiers |= fit_views(updated_views)
    # The calibration parameters are now fixed, so the final fit can include the calibration set.
    refit_tasks = [
        partial(_fit_classifier, name, training_sets[name].union(calibration))
        for name in classifiers
    ]
    models = run_concurrently(spark, refit_tasks)
    return {
        name: replace(classifiers[name], model=model)
        for name, model in zip(classifiers, models)
    }


def _exclude_known_texts(views: DataFrame, known: DataFrame) -> DataFrame:
    """Drop rows whose text is in ``known``; :class:`CoTrainingConfig` bounds the broadcast size."""
    hashes = F.broadcast(known.select(F.col("key.text_hash").alias("known")))
    return views.join(hashes, F.col("key.text_hash") == F.col("known"), "left_anti")


def _select_pseudo_labels(
    classifier: _ViewClassifier,
    unlabelled: DataFrame,
    positive_rate: float,
    config: CoTrainingConfig,
) -> DataFrame:
    """Select the most confident predictions per class, in proportion to the true labels."""
    scored = classifier.weigh(unlabelled)
    evidence = F.col(f"{classifier.name}_evidence")
    positives, negatives = (
        scored.filter(
            (class_evidence >= _MIN_EVIDENCE)
            & (_posterior_probability(class_evidence, prior) >= config.confidence)
        )
        .orderBy(class_evidence.desc(), F.xxhash64("key"))
        .limit(int(np.ceil(config.per_round * prior)))
        .select(*unlabelled.columns, F.lit(label).alias("label"))
        for label, class_evidence, prior in (
            (1.0, evidence, positive_rate),
            (0.0, -evidence, 1 - positive_rate),
        )
    )
    return positives.union(negatives)


def _fit_classifier(name: str, lessons: DataFrame) -> Model:
    # A rare type of low-quality text may show in only one feature, so every split considers all.
    forest = partial(
        RandomForestClassifier, maxDepth=6, featureSubsetStrategy="all", seed=1
    )
    estimator = (
        forest(featuresCol=name, maxBins=64)
        if name == TEXT
        else NaiveBayes(featuresCol=name)
    )
    # The training set is bounded, and one sorted partition yields the same model on any cluster.
    return estimator.fit(lessons.coalesce(1).sortWithinPartitions("key"))


def _fit_calibrated_view(
    name: str, lessons: DataFrame, calibration: DataFrame
) -> _ViewClassifier:
    classifier = _ViewClassifier(name, _fit_classifier(name, lessons))
    scored_rows = (
        classifier.weigh(calibration).select(f"{name}_evidence", "label").collect()
    )
    return _ViewClassifier(
        name,
        classifier.model,
        *_fit_platt_scaling(*np.array(scored_rows).reshape(-1, 2).T),
    )


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept to smoothed labels (Platt, 1999), excluding the prior."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([logits, np.ones(len(logits))])
    # The logistic loss has curvature at most 1/4, so steps using this bound never overshoot.
    hessian_bound = design_matrix.T @ design_matrix / 4 + np.eye(2)
    prior_log_odds = np.log((n_positive + 1) / (n_negative + 1))
    coefs = np.zeros(2)
    for _ in range(500):
        residuals = targets - 1 / (1 + np.exp(-prior_log_odds - design_matrix @ coefs))
        coefs += np.linalg.solve(hessian_bound, design_matrix.T @ residuals - coefs)
    return float(coefs[0]), float(coefs[1])


def _posterior_probability(evidence: Column, base_rate: float) -> Column:
    return 1 / (1 + F.exp(-evidence) * ((1 - base_rate) / base_rate))

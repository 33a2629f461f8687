"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

All features are document-level and depend only on the text: the count and density of lexicon
matches, their proximity to second-person pronouns, and the rates of capitals, punctuation and
obfuscated spellings. Density is measured on the densest passage, so a long text cannot dilute a
short toxic one. Training uses a bounded sample; scoring is a single pass without a shuffle.
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from string import ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.batches import to_list_array, sliced_udf
from duebook.llm.corpus import select_keyed_texts, sanitize_text
from duebook.llm.labels import MAX_EXAMPLES, sample_labelled_rows
from duebook.llm.lexicon import (
    NUM_FOLDS,
    INSULTS,
    SECOND_PERSON,
    learn_lexicon,
    lexicon_masks,
    deobfuscate_words,
)
from duebook.llm.scratch import scratch_tables
from duebook.llm.words import Words, count_characters
from duebook.sources.storage import SharedPath

REJECT_THRESHOLD = 0.3
MAX_TERMS = 10_000
_LEXICON_NAMES = ("insult", "learned_word", "learned_stem")
FEATURES = (
    *(
        f"{lexicon_name}_{metric}"
        for metric in ("count", "peak", "density")
        for lexicon_name in _LEXICON_NAMES
    ),
    "second_person_proximity",
    "second_person_rate",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

_OBFUSCATION_PATTERN = r"[A-Za-z][013457@$*]+[A-Za-z]"
_PASSAGE_WORDS, _NEAR_WORDS = 100, 4
_MIN_LEAF_EXAMPLES = 20
# Isolating a single misclassified example lowers the squared residuals by up to 16.
_MIN_SPLIT_GAIN = 24
_CALIBRATION_BINS, _PRIOR_WEIGHT = 20, 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, trees and calibration, or a ``constant`` score for single-class data."""

    lexicon: Mapping[str, int]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        metadata = json.loads(
            (SharedPath(spark, model_dir) / "model.json").first_line()
        )
        if not metadata.pop("has_trees"):
            return cls(**metadata)
        return cls(
            trees=GBTClassificationModel.load(f"{model_dir}/trees"),
            calibration=IsotonicRegressionModel.load(f"{model_dir}/calibration"),
            **metadata,
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a new directory, for scoring other corpora without retraining."""
        has_trees = self.trees is not None
        if has_trees:
            self.trees.save(f"{model_dir}/trees")
            self.calibration.save(f"{model_dir}/calibration")
        metadata = {
            "lexicon": self.lexicon,
            "constant": self.constant,
            "has_trees": has_trees,
        }
        (SharedPath(spark, model_dir) / "model.json").create(json.dumps(metadata))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row as a ``document`` struct with a toxicity ``score`` from 0 to 1.

        Null text is scored as an empty string, whose features are all 0.
        """
        document = F.struct("*").alias("document")
        if self.trees is None:
            return docs.select(document, F.lit(self.constant).alias("score"))
        features_df = docs.select(
            document, _feature_vector(sanitize_text(), F.lit(NUM_FOLDS), self.lexicon)
        )
        return self.calibration.transform(_raw_scores(self.trees, features_df)).select(
            "document", "score"
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from at most ``max_examples`` documents.

    One fold is held out from tree training for calibration. If the other folds contain only one
    class, the model always predicts that class. With no examples, it always predicts 0.
    """
    fold = F.pmod("key.text_hash", NUM_FOLDS).cast("int").alias("fold")
    sample = sample_labelled_rows(
        select_keyed_texts(docs), labels, "toxic", max_examples
    )
    with scratch_tables(docs.sparkSession, "toxicity") as materialize:
        examples = materialize(sample.select("text", "label", fold), "examples")
        is_train = F.col("fold") > 0
        class_counts = dict(
            examples.filter(is_train).groupBy("label").count().collect()
        )
        if len(class_counts) < 2:
            return ToxicityModel({}, constant=max(class_counts, default=0.0))
        lexicon = learn_lexicon(examples, max_terms, materialize)
        features = _feature_vector(F.col("text"), F.col("fold"), lexicon)
        features_df = materialize(
            examples.select("label", "fold", features), "described"
        )
        # The sample is bounded, so use one sorted partition for reproducible trees on any cluster.
        train_df = (
            features_df.filter(is_train)
            .coalesce(1)
            .sortWithinPartitions("label", "features")
        )
        trees = _build_gbt_classifier(class_counts.values()).fit(train_df)
        calibration = _calibrate(_raw_scores(trees, features_df.filter(~is_train)))
    return ToxicityModel(lexicon, trees, calibration)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return model.score(docs).filter(F.col("score") < threshold).select("document.*")


def dense_features(
    texts: pa.Array, folds: np.ndarray, lexicon: Mapping[str, int]
) -> np.ndarray:
    """Compute one row of :data:`FEATURES` per text, using its out-of-fold lexicon."""
    words = deobfuscate_words(texts)
    vocabulary, codes = words.dictionary()

    def match_terms(terms: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(vocabulary, pa.array(terms)))[codes]

    fold_bits = np.repeat((1 << folds).astype(np.uint8), words.counts)
    learned_masks = [
        fold_mask[codes] & fold_bits > 0
        for fold_mask in lexicon_masks(vocabulary, lexicon)
    ]
    match_masks = [
        match_terms([*INSULTS, *(f"{insult}s" for insult in INSULTS)]),
        *learned_masks,
    ]
    counts, peaks = zip(*(_counts_and_peaks(words, mask) for mask in match_masks))
    match_rows, match_positions = _marked_word_positions(
        words, np.any(match_masks, axis=0)
    )
    pronoun_rows, pronoun_positions = _marked_word_positions(
        words, match_terms(SECOND_PERSON)
    )
    lower, upper = np.searchsorted(
        pronoun_positions,
        [match_positions - _NEAR_WORDS, match_positions + _NEAR_WORDS + 1],
    )
    densities = np.array(peaks) / np.clip(words.counts, 1, _PASSAGE_WORDS)
    rate_numerators = [
        np.bincount(match_rows[lower < upper], minlength=len(texts)),
        np.bincount(pronoun_rows, minlength=len(texts)),
        *(
            count_characters(texts, chars)
            for chars in (ascii_uppercase, "!", punctuation)
        ),
        pc.count_substring_regex(texts, _OBFUSCATION_PATTERN).to_numpy(),
    ]
    rates = np.array(rate_numerators) / np.maximum(words.counts, 1)
    return np.column_stack([*counts, *peaks, *densities, *rates])


def _marked_word_positions(
    words: Words, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position of each word selected by ``mask``.

    Positions are padded by one passage length between texts, so no passage spans two texts.
    """
    positions = np.flatnonzero(mask)
    row_indices = np.searchsorted(words.offsets, positions, "right") - 1
    return row_indices, positions + row_indices * _PASSAGE_WORDS


def _counts_and_peaks(words: Words, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row_indices, positions = _marked_word_positions(words, mask)
    passage_counts = np.searchsorted(positions, positions + _PASSAGE_WORDS) - np.arange(
        len(positions)
    )
    peaks = np.zeros(len(words.counts), np.int64)
    np.maximum.at(peaks, row_indices, passage_counts)
    return np.bincount(row_indices, minlength=len(peaks)), peaks


def _feature_vector(text: Column, fold: Column, lexicon: Mapping[str, int]) -> Column:
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        features = dense_features(texts, folds.to_numpy(), lexicon)
        return to_list_array(
            features.ravel(), np.arange(len(features) + 1) * len(FEATURES)
        )

    return array_to_vector(
        sliced_udf(extract_features, "array<double>")(text, fold)
    ).alias("features")


def _build_gbt_classifier(class_sizes: Collection[int]) -> GBTClassifier:
    """Build a classifier with a minimum leaf size and split gain to avoid fitting label noise."""
    classifier = GBTClassifier(
        maxIter=12, maxDepth=3, maxBins=256, checkpointInterval=-1, seed=1
    )
    classifier.setMinInstancesPerNode(
        min(_MIN_LEAF_EXAMPLES, 1 + min(class_sizes) // 3)
    )
    return classifier.setMinInfoGain(_MIN_SPLIT_GAIN / sum(class_sizes))


def _raw_scores(trees: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )


def _calibrate(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from raw scores to observed toxicity rates.

    Each bin is smoothed toward its mean raw score, and anchor points are added at 0 and 1, so
    that a few examples cannot distort the calibration curve.
    """
    mean_score = F.avg("raw")
    weight = F.count("*") + _PRIOR_WEIGHT
    bins = scored_df.groupBy(F.floor(F.col("raw") * _CALIBRATION_BINS)).agg(
        mean_score.alias("raw"),
        ((F.sum("label") + mean_score * _PRIOR_WEIGHT) / weight).alias("label"),
        weight.alias("weight"),
    )
    endpoint = F.col("id").cast("double")
    anchors = scored_df.sparkSession.range(0, 2, numPartitions=1).select(
        endpoint, endpoint, F.lit(_PRIOR_WEIGHT)
    )
    points = bins.select("raw", "label", "weight").union(anchors).coalesce(1)
    isotonic = IsotonicRegression(
        featuresCol="raw", weightCol="weight", predictionCol="score"
    )
    return isotonic.fit(points)

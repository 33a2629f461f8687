"""Holdout accuracy tests for the toxicity and quality classifiers. Insults and spam are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duebook.llm.corpus import select_keyed_texts, read_corpus_table
from duebook.llm.jobs import document_quality
from duebook.llm.labels import sample_labelled_rows, training_labels
from duebook.llm.quality import CoTrainingConfig, score_quality
from duebook.llm.toxicity import (
    FEATURES,
    REJECT_THRESHOLD,
    ToxicityModel,
    dense_features,
    train_toxicity,
)
from tests.llm.support import documents, make_edge_case_rows, read_rows, table, text


def read_holdout_labels(data_dir: str, column: str) -> dict[int, int]:
    labels = read_rows(data_dir, "labels", "doc_id", column)
    return {
        doc_id: label
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }


def make_labels_df(spark, rows):
    label_rows = [(doc_id, label, label) for doc_id, label in rows]
    return table(spark, label_rows, doc_id="int64", quality="int32", toxic="int32")


@pytest.fixture(scope="module")
def toxicity(spark, medium_dir, tmp_path_factory):
    """Return a trained toxicity model after a save/load round trip."""
    docs = read_corpus_table(spark, medium_dir, "documents")
    model_dir = tmp_path_factory.mktemp("m")
    train_toxicity(docs, training_labels(spark, medium_dir)).save(spark, str(model_dir))
    return ToxicityModel.load(spark, str(model_dir))


def test_training_labels_exclude_holdout_set(spark, medium_dir):
    training_ids = {row.doc_id for row in training_labels(spark, medium_dir).collect()}
    all_ids = {doc_id for (doc_id,) in read_rows(medium_dir, "labels", "doc_id")}
    assert training_ids == all_ids - set(read_holdout_labels(medium_dir, "toxic"))


def test_sample_is_bounded_and_deduplicated_by_id_and_text(spark, tmp_path):
    rows = [(1, "a"), (1, "b"), (2, "c"), (3, "c"), (4, "d"), (None, "e"), (5, "f")]
    texts = select_keyed_texts(documents(spark, tmp_path, rows))
    labels = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, 0), (4, None), (None, 1), (5, 7)]
    )
    sample = sample_labelled_rows(texts, labels, "toxic").select("key.doc_id", "label")
    assert sorted(sample.collect()) == [(1, 1.0), (2, 0.0)]
    assert sample_labelled_rows(texts, labels, "toxic", max_examples=1).count() == 1


def test_toxicity_f1_and_brier_score_on_holdout_set(spark, medium_dir, toxicity):
    scored = toxicity.score(read_corpus_table(spark, medium_dir, "documents"))
    scores = dict(scored.select("document.doc_id", "score").collect())
    labels = read_holdout_labels(medium_dir, "toxic")
    confusion = Counter(
        (scores[doc_id] >= REJECT_THRESHOLD, label) for doc_id, label in labels.items()
    )
    true_positives = confusion[True, 1]
    assert (
        2
        * true_positives
        / (2 * true_positives + confusion[True, 0] + confusion[False, 1])
        >= 0.85
    )
    assert (
        np.mean([(scores[doc_id] - label) ** 2 for doc_id, label in labels.items()])
        < 0.03
    )


def test_toxicity_scores_full_text_and_edge_case_rows(spark, tmp_path, toxicity):
    benign_text = "the harbour lies still under the moon. " * 20_000
    toxic_rows = [
        (1, benign_text + "You stupid idiot, you worthless moron."),
        (2, "a $tup1d l0ser, 1d10t"),
    ]
    rows = [*toxic_rows, (3, benign_text), *make_edge_case_rows()]
    scored = toxicity.score(documents(spark, tmp_path, rows)).select(
        "document.doc_id", "score"
    )
    scores = scored.collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    by_id = dict(scores)
    assert min(by_id[1], by_id[2]) >= REJECT_THRESHOLD > max(by_id[3], by_id[9001])
    assert by_id[9001] == by_id[9002]


def test_features_do_not_leak_across_texts_or_folds():
    texts = pa.array(["You utter IDIOT!! zorgs", "you", "m0ron zorgs a b c d you"])
    features = dense_features(texts, np.array([0, 0, 1]), {"zor*": 0b01})
    first, second, third = (dict(zip(FEATURES, row, strict=True)) for row in features)
    assert (first["insult_density"], first["second_person_proximity"]) == (0.25, 0.5)
    assert (first["learned_stem_count"], third["learned_stem_count"]) == (1, 0)
    assert (first["exclamation_rate"], first["capitals_rate"]) == (0.5, 1.5)
    assert second["second_person_proximity"] == third["second_person_proximity"] == 0
    assert third["insult_count"] == 1 and third["obfuscation_rate"] > 0


def test_quality_per_class_recall_on_holdout_set(spark, medium_dir):
    predictions = dict(
        document_quality(spark, medium_dir).select("doc_id", "kept").collect()
    )
    labels = read_holdout_labels(medium_dir, "quality")
    for target in (0, 1):
        assert (
            np.mean(
                [
                    predictions[doc_id] == target
                    for doc_id, label in labels.items()
                    if label == target
                ]
            )
            >= 0.9
        )


def test_co_training_extends_metadata_view_to_unlabelled_sources(spark, tmp_path):
    rows = [
        (n, f"the {text(n, 30)}." if n % 2 else f"BUY$$$ {n} " * 20) for n in range(400)
    ]
    docs = documents(spark, tmp_path, rows + make_edge_case_rows())
    source = F.concat(F.col("doc_id") % 2, F.col("doc_id") < 200)
    labels = make_labels_df(spark, [(n, n % 2) for n in range(200)])
    scores = score_quality(docs, labels, [source], CoTrainingConfig(rounds=1)).collect()
    assert len(scores) == len(rows + make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    unlabelled = [row for row in scores if row.doc_id in range(200, 400)]
    assert all(abs(row.metadata_score - row.doc_id % 2) < 0.2 for row in unlabelled)


@pytest.mark.parametrize(
    "rows", [[(1, "a"), (2, None)], []], ids=["unlabelled", "empty"]
)
def test_rejects_no_documents_when_labels_are_empty(spark, tmp_path, rows):
    docs = documents(spark, tmp_path, rows)
    labels = make_labels_df(spark, [])
    scored = train_toxicity(docs, labels).score(docs)
    assert [row.score for row in scored.collect()] == [0] * len(rows)
    assert [row.score for row in score_quality(docs, labels).collect()] == [1] * len(
        rows
    )

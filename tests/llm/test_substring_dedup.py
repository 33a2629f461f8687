"""Removal of repeated passages against a dictionary of all windows."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from duebook.llm import substring_dedup
from duebook.llm.corpus import select_keyed_texts
from duebook.llm.substring_dedup import remove_repeated_passages, find_repeated_windows
from duebook.llm.words import split_words
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_words,
    text,
)
from tests.support import settings


def brute_force(rows, window_size: int) -> Counter:
    tokenized = [(doc_id, (content or "").encode().split()) for doc_id, content in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for i in range(len(words) - window_size + 1):
            first_doc_ids.setdefault(b" ".join(words[i : i + window_size]), doc_id)
    expected = Counter()
    for doc_id, words in tokenized:
        removed_indices = set()
        for i in range(len(words) - window_size + 1 if doc_id is not None else 0):
            if first_doc_ids[b" ".join(words[i : i + window_size])] < doc_id:
                removed_indices.update(range(i, i + window_size))
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected[doc_id, len(words), len(removed_indices), deduped_text.decode()] += 1
    return expected


def test_removes_repeated_passages_from_all_but_first_document(spark, tmp_path):
    passage = generate_words(1, 80)
    rows = make_edge_case_rows() + [
        (5, " ".join(generate_words(2, 30) + passage + generate_words(3, 30))),
        (3, "\n".join(passage + passage)),
        (6, " ".join(passage[:49] + ["break"] + passage[30:80])),
        (7, " ".join(passage).upper()),
        (8, "la " * 300),
        (9, "la " * 50),
        (10, text(9004, 70)),
        (9999, " ".join(generate_words(9008, 300_000)[-60:])),
    ]
    result = remove_repeated_passages(documents(spark, tmp_path, rows)).collect()
    assert Counter(row[:4] for row in result) == brute_force(rows, 50)
    spans = {row.doc_id: row.spans for row in result if row.spans}
    assert spans == {5: [(30, 110)], 6: [(50, 100)], 9: [(0, 50)], 9999: [(0, 60)]}


def test_deduplicates_bucket_spanning_multiple_arrow_batches(spark, tmp_path):
    rows = [
        (n * 37 % 101, f"{text(n % 7, 3)} {text(0, 9)} {text(n % 5, 3)}")
        for n in range(60)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        result = collect_multiset(
            remove_repeated_passages(documents(spark, tmp_path, rows), 10).drop("spans")
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert result == brute_force(rows, 10)


def test_hash_collisions_do_not_cause_false_positives():
    words = split_words(pa.array(["a b c", "c b a b", "b a"]))
    colliding_hashes = np.zeros(len(words.strings), np.uint64)
    is_repeated = find_repeated_windows(words, colliding_hashes, np.array([1, 2, 3]), 2)
    assert is_repeated.tolist() == [False, False, False, False, True, True]


def test_boilerplate_line_does_not_skew_buckets(spark, tmp_path):
    rows = [
        (n, f"{text(n, 60)} {text(-1, 30)} {text(n + 1000, 60)}") for n in range(2, 300)
    ]
    super_kmers_df = substring_dedup._build_super_kmers(
        select_keyed_texts(documents(spark, tmp_path, rows)), 50, b""
    )
    assert (
        super_kmers_df.groupBy("minimiser").count().agg(F.max("count")).first()[0] <= 5
    )


def test_hot_passage_is_salted_across_partitions_and_retained_once(spark, tmp_path):
    rows = [(n * 37 % 211, f"{text(n, 3)} {text(-1, 50)}") for n in range(2, 130)]
    docs_df = documents(spark, tmp_path, rows, files=4)
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_batch_conf):
        super_kmers_df = substring_dedup._build_super_kmers(
            select_keyed_texts(docs_df), 50, b""
        )
        hot_key_df = super_kmers_df.filter("minimiser > 0 AND packed IS NOT NULL")
        partition_counts = collect_multiset(
            substring_dedup._repartition_with_salt(hot_key_df).select(
                "minimiser", F.spark_partition_id()
            )
        )
        result = collect_multiset(remove_repeated_passages(docs_df).drop("spans"))
    assert len({minimiser for minimiser, _ in partition_counts}) == 1
    assert max(partition_counts.values()) < partition_counts.total() / 3
    assert result == brute_force(rows, 50)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert remove_repeated_passages(documents(spark, tmp_path, [])).isEmpty()

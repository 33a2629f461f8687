"""Tests that each pipeline stage drops only the rows it should. All injected rows are synthetic."""

import shutil
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import documents, make_edge_case_rows, read_rows, text


def test_injected_rows_are_dropped_at_expected_stage(spark, tmp_path, small_dir):
    (benchmark_text,), *_ = read_rows(small_dir, "benchmark", "text")
    benign_texts = [
        " ".join(f"{word}{n * 2}" for n in range(200))
        for word in ("quay", "pier", "dock")
    ]
    expected_drops = {
        "toxicity": (
            7001,
            f"{benign_texts[2]} You stupid, pathetic idiot. Worthless moron, loser.",
        ),
        "exact_dedup": (7002, benign_texts[0].replace(" ", "\n ")),
        "near_dedup": (7003, f"{benign_texts[1]} and a little more"),
        "decontamination": (7004, f"{benign_texts[2]} {benchmark_text}"),
    }
    clean = [
        (6001, benign_texts[0]),
        (6002, benign_texts[1]),
        (9001, None),
        (9005, text(9005, 70)),
    ]
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    docs = documents(
        spark,
        tmp_path,
        [*rows, *expected_drops.values(), *clean, *make_edge_case_rows()],
    )
    input_dtypes = docs.dtypes

    *filters, (_, encode) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(expected_drops)
    for name, stage in filters:
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        remaining = Counter(map(tuple, docs.select("doc_id", "text").collect()))
        assert docs.dtypes == input_dtypes and expected_drops.pop(name) not in remaining
        assert all(row in remaining for row in [*expected_drops.values(), *clean])
    assert set(remaining.values()) == {1} and len(remaining) > 0.7 * len(rows)

    encoded = (
        encode(spark, docs, small_dir).select("doc_id", "decoded_sha256").collect()
    )
    digests = [
        (doc_id, sha256((content or "").encode()).hexdigest())
        for doc_id, content in remaining
    ]
    assert Counter(map(tuple, encoded)) == Counter(digests)


def test_empty_tables_pass_through_every_stage(spark, tmp_path, small_dir):
    for name in ("documents", "benchmark"):
        empty_table = pq.read_schema(f"{small_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    shutil.copy(f"{small_dir}/labels.parquet", tmp_path)
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in tokens.columns and tokens.isEmpty()

"""Tests for exact deduplication and for reconstructing texts from their chunk recipes."""

from pyspark.sql import functions as F

from duebook.llm import exact_dedup
from duebook.llm.exact_dedup import (
    chunk_recipes,
    build_chunk_store,
    find_exact_duplicates,
    short_hash,
)
from tests.llm.support import collect_multiset, documents, make_edge_case_rows, text

SENTENCES = [f"{text(seed, 9)}." for seed in range(400)]


def test_groups_duplicates_in_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (4, "a  b"),
        (2, "a\r\n\x0bb"),
        (3, " a b"),
        (1, "a b"),
    ]
    rows.append((9500, text(9004, 70)))
    result = find_exact_duplicates(documents(spark, tmp_path, rows)).drop("text_sha256")
    assert sorted(
        collect_multiset(result.filter("group_size > 1")).elements(), key=str
    ) == [
        (2, 2, 2, True),
        (4, 2, 2, False),
        (9001, 9001, 3, True),
        (9002, 9001, 3, False),
        (9005, 9005, 2, False),
        (9005, 9005, 2, True),
        (9500, 9500, 2, True),
        (None, 9001, 3, False),
        (None, 9500, 2, False),
    ]
    assert result.count() == len(rows)


def test_recipes_reconstruct_texts_and_reuse_chunks_of_shifted_content(spark, tmp_path):
    texts = [
        " ".join(SENTENCES),
        " ".join(["New opening.", *SENTENCES]),
        "y" * 600_000,
        "",
    ]
    docs = documents(spark, tmp_path, list(enumerate(texts)))
    chunks = {
        bytes(chunk_id): chunk for chunk_id, chunk in build_chunk_store(docs).collect()
    }
    recipes_df = chunk_recipes(docs, short_hash)
    recipes = [
        list(map(bytes, row.recipe)) for row in recipes_df.orderBy("key").collect()
    ]
    assert ["".join(map(chunks.get, recipe)) for recipe in recipes] == texts
    assert len(set(recipes[0]) - set(recipes[1])) <= 3 < len(recipes[0]) / 5
    assert max(map(len, chunks.values())) <= 1 << 18
    assert "Python" not in recipes_df._jdf.queryExecution().executedPlan().toString()


def test_chunk_id_collisions_do_not_cause_false_duplicates(spark, tmp_path):
    docs = documents(spark, tmp_path, [(1, "ab"), (2, "ba"), (3, "ab")])

    def hash_by_length(chunk):
        return F.length(chunk)

    assert (
        exact_dedup.select_chunk_id_function(docs, [hash_by_length, short_hash])
        is short_hash
    )
    canonical_ids = find_exact_duplicates(docs, [hash_by_length]).select(
        "doc_id", "keep_id"
    )
    assert dict(canonical_ids.collect()) == {1: 1, 2: 2, 3: 1}

"""Tests for shard balance, contiguous positions and slot map rebalancing."""

import zlib
from collections import Counter

import pytest

from duebook.llm.jobs import balanced_shards
from duebook.llm.sharding import (
    SlotMap,
    assign_shards,
    rebalance,
    record_sizes,
    write_shards,
)
from tests.llm.support import documents, make_edge_case_rows, read_rows, text


def shard_skew_ratio(rows) -> float:
    """Return the ratio of the largest shard size to the smallest, measured in bytes."""
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    return max(sizes.values()) / min(sizes.values())


def assert_contiguous_positions(rows, position_col: str) -> None:
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row[position_col] for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_shards_are_balanced_and_identical_texts_are_colocated(spark, medium_dir):
    rows = balanced_shards(spark, medium_dir).collect()
    texts = read_rows(medium_dir, "documents", "doc_id", "text")
    encoded = [(doc_id, content.encode()) for doc_id, content in texts]
    assert {row[:3] for row in rows} == {
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    }
    assert {row.shard for row in rows} == set(range(16)) and shard_skew_ratio(
        rows
    ) < 1.01
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {data for _, data in encoded}
    )
    assert_contiguous_positions(rows, "slot")


def test_hot_key_is_spread_across_shards(spark, tmp_path, output_dir):
    rows = [(n, text(n if n % 3 else 0, 20)) for n in range(900)]
    assignments = assign_shards(
        documents(spark, tmp_path, rows), output_dir, 8
    ).collect()
    assert len(assignments) == 900 and shard_skew_ratio(assignments) < 1.02
    assert len(SlotMap.load(spark, output_dir).scattered) == 1


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_every_row_gets_a_position(spark, tmp_path, output_dir, rows):
    assignments = assign_shards(
        documents(spark, tmp_path, rows), output_dir, 4
    ).collect()
    assert Counter(row[:2] for row in assignments) == Counter(
        (doc_id, len((content or "").encode()) + 1) for doc_id, content in rows
    )
    assert_contiguous_positions(assignments, "position")


def test_rebalancing_moves_few_slots_and_keeps_every_version(
    spark, tmp_path, output_dir
):
    docs = documents(spark, tmp_path, [(n, text(n, 10)) for n in range(3000)])
    records = record_sizes(docs)
    initial_map = rebalance(records, SlotMap.even(4, slots=256), 4)
    expanded_map = rebalance(records, initial_map, 5)
    assert rebalance(records, initial_map, 4).shard_of_slot == initial_map.shard_of_slot
    assert (
        30
        < sum(
            old != new
            for old, new in zip(initial_map.shard_of_slot, expanded_map.shard_of_slot)
        )
        < 60
    )
    assert set(rebalance(records, expanded_map, 3).shard_of_slot) == {0, 1, 2}

    initial_map.save(spark, output_dir)
    expanded_map.save(spark, output_dir)
    assert (SlotMap.load(spark, output_dir, 1), SlotMap.load(spark, output_dir)) == (
        initial_map,
        expanded_map,
    )
    with pytest.raises(FileExistsError):
        expanded_map.save(spark, output_dir)

    write_shards(docs, expanded_map, str(tmp_path / "shards"))
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert shards_df.select("document.*").columns == docs.columns
    assert all(
        560 < row["count"] < 640 for row in shards_df.groupBy("shard").count().collect()
    )

"""Exact prefix filter for candidates that LSH banding cannot separate (Chaudhuri et al., 2006).

A text with n shingles shares at least k = ceil(threshold * n) of them with any similar text, so the
rarest shared shingle is not among its k - 1 most frequent. Bucketing each text by its remaining
shingles therefore misses no pair, and high-frequency boilerplate produces no buckets.

Shingle counts are pre-aggregated within blocks of texts and shuffled as one array per block and
hash range. Each shingle is sent once per block, regardless of its frequency.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import counts_to_offsets, concat_ranges, runs
from duebook.llm.bagminhash import build_shingle_bags
from duebook.llm.batches import to_list_array

_COUNTS_SCHEMA = (
    "block bigint, hash_range bigint, shingles array<bigint>, counts array<bigint>"
)
_EPSILON = 1e-6


def build_prefix_buckets(
    texts: DataFrame, shingle_words: int, threshold: float, num_blocks: int
) -> DataFrame:
    """Return candidate (``bucket``, ``node``) memberships for rows of ``node`` and ``text``.

    Both the texts and their shingles are split into ``num_blocks`` parts so each fits in a task.
    """

    def extract_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        text_indices, hashes = build_shingle_bags(
            block["text"].combine_chunks(), shingle_words
        ).occurrences()
        return text_indices, hashes.view(np.int64)

    def count_in_block(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(extract_shingles(block)[1], return_counts=True)
        hash_ranges = (shingles >> 32) * num_blocks >> 32
        starts, lengths = runs(hash_ranges)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(starts)),
                "hash_range": hash_ranges[starts],
                "shingles": to_list_array(shingles, counts_to_offsets(lengths)),
                "counts": to_list_array(counts, counts_to_offsets(lengths)),
            }
        )

    def sum_counts(partial_counts: pa.Table) -> pa.Table:
        _, inverse = np.unique(
            _flatten_column(partial_counts, "shingles"), return_inverse=True
        )
        totals = np.bincount(inverse, _flatten_column(partial_counts, "counts")).astype(
            np.int64
        )[inverse]
        lengths = partial_counts["counts"].combine_chunks().value_lengths().to_numpy()
        return partial_counts.drop_columns("counts").append_column(
            "counts", to_list_array(totals, counts_to_offsets(lengths))
        )

    def select_prefix_shingles(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        text_indices, shingles = extract_shingles(block)
        _, inverse = np.unique(shingles, return_inverse=True)
        totals = _flatten_column(global_counts, "counts")[
            np.argsort(_flatten_column(global_counts, "shingles"))
        ][inverse]
        order = np.lexsort((shingles, -totals, text_indices))
        sizes = np.bincount(text_indices)
        in_prefix = (
            concat_ranges(1, sizes) >= np.repeat(sizes, sizes) * threshold - _EPSILON
        )
        selected = order[in_prefix & (totals[order] > 1)]
        return pa.table(
            {
                "bucket": shingles[selected],
                "node": block["node"].take(text_indices[selected]),
            }
        )

    def group_by_block():
        block = F.pmod(F.xxhash64("node"), num_blocks).alias("block")
        return texts.select(block, "node", "text").groupBy("block")

    counts = group_by_block().applyInArrow(count_in_block, _COUNTS_SCHEMA)
    totals = (
        counts.groupBy("hash_range")
        .applyInArrow(sum_counts, _COUNTS_SCHEMA)
        .groupBy("block")
    )
    return (
        group_by_block()
        .cogroup(totals)
        .applyInArrow(select_prefix_shingles, "bucket bigint, node bigint")
    )


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()

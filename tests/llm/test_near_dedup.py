"""Tests for near-duplicate clusters against brute force, and BagMinHash against weighted Jaccard."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm.arrays import mix64
from duebook.llm.bagminhash import Bags, build_shingle_bags, compute_signatures
from duebook.llm.near_dedup import NearDedupConfig, cluster_by_similarity, near_copies
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_words,
    read_rows,
    text,
)


def shingles(content: str | None) -> Counter:
    words = (content or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force(rows) -> Counter:
    bags, clusters = [shingles(content) for _, content in rows], list(range(len(rows)))
    sizes = [bag.total() for bag in bags]
    for left, right in combinations(range(len(rows)), 2):
        common_shingles = bags[left].keys() & bags[right].keys()
        intersection_size = sum(
            min(bags[left][key], bags[right][key]) for key in common_shingles
        )
        if 5 * intersection_size >= 4 * (
            sizes[left] + sizes[right] - intersection_size
        ):
            clusters = [
                clusters[left] if cluster == clusters[right] else cluster
                for cluster in clusters
            ]
    expected = Counter()
    for cluster in set(clusters):
        ids = [
            row[0] for row, row_cluster in zip(rows, clusters) if row_cluster == cluster
        ]
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        expected.update(
            (doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids)
        )
    return expected


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"edit{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def families() -> list[tuple[int, str]]:
    """Generate an edit chain, a tight cluster, near-threshold texts and boilerplate-heavy texts."""
    chain = [generate_words(1, 150)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 2, step))
    tight_cluster = [
        apply_random_edits(generate_words(2, 150), 1, seed) for seed in range(60)
    ]
    near_threshold = [
        apply_random_edits(generate_words(3, 150), 1 + seed % 4, seed)
        for seed in range(80)
    ]
    boilerplate_heavy = [
        generate_words(4, 90) + generate_words(100 + seed // 2, 25) + [f"n{seed}"]
        for seed in range(60)
    ]
    texts = [
        " ".join(words)
        for words in chain + tight_cluster + near_threshold + boilerplate_heavy
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, 1000))


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({1: 1, 2: 1, 3: 1}, {1: 1, 2: 1, 4: 1}),
        ({1: 5}, {1: 6}),
        ({1: 3, 2: 100_000, 3: 1}, {1: 7, 2: 60_000, 4: 5000}),
        (dict.fromkeys(range(1, 9000), 1), {n: 1 + n % 2 for n in range(1000, 10_000)}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    entries = [
        (i, *entry)
        for i, counts in enumerate([left, right])
        for entry in counts.items()
    ]
    bag_indices, elements, weights = np.array(entries).T
    left_sig, right_sig = compute_signatures(
        Bags(2, bag_indices, mix64(elements.astype(np.uint64)), weights), 8000
    )
    left, right = Counter(left), Counter(right)
    similarity = (left & right).total() / (left | right).total()
    assert (left_sig == right_sig).mean() == pytest.approx(similarity, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(["", "one", "la " * 500, text(1, 40), text(2, 5000)])
    batch_signatures = compute_signatures(build_shingle_bags(texts, 5), 64)
    for i in range(len(texts)):
        assert (
            compute_signatures(build_shingle_bags(texts[i : i + 1], 5), 64)
            == batch_signatures[i]
        ).all()


def test_similarity_threshold_is_inclusive_and_counts_repeated_shingles():
    texts = [
        text(1, 104),
        text(1, 84),
        text(2, 104),
        text(2, 83),
        "la " * 50,
        "la " * 500,
    ]
    assert cluster_by_similarity(
        build_shingle_bags(pa.array(texts), 5), 0.8
    ).tolist() == [0, 0, 2, 3, 4, 5]


def test_clusters_match_brute_force_on_sample_and_edge_case_rows(
    spark, tmp_path, small_dir
):
    rows = read_rows(small_dir, "documents", "doc_id", "text") + make_edge_case_rows()
    rows += [
        (8001, text(9004, 70).upper()),
        (8002, text(9008, 290_000)),
        (8003, "two words"),
    ]
    assert collect_multiset(
        near_copies(documents(spark, tmp_path, rows))
    ) == brute_force(rows)


def test_clusters_exceeding_block_size_match_brute_force(spark, tmp_path):
    rows = families()
    config = NearDedupConfig(block_shingles=1200, block_texts=8, crowded_bucket=4)
    assert collect_multiset(
        near_copies(documents(spark, tmp_path, rows), config)
    ) == brute_force(rows)

"""Vectorized BagMinHash signatures (Ertl, KDD 2018) for batches of multisets.

Each (element, weight level) pair has its own Poisson process, whose points are assigned to random
signature slots. Each slot stores the earliest arrival time over the levels up to each element's
weight. The probability that two multisets collide in a slot is therefore exactly their weighted
Jaccard similarity. Weights are counts, so integer levels introduce no discretization error.

Levels are not enumerated individually. One process covers each power-of-two weight interval and is
bisected only while its next point precedes a time threshold by which all slots should be filled.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from duebook.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    runs,
    sliding_hashes,
)
from duebook.llm.words import split_words

_POSITION_BITS = np.uint64(24)
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Bags(NamedTuple):
    """Batch of multisets: bag ``owners[i]`` contains hash ``elements[i]`` ``weights[i]`` times."""

    n_bags: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each multiset."""
        return np.bincount(self.owners, self.weights, self.n_bags).astype(np.int64)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bag id and hash of each (element, occurrence index) pair.

        This expands the multisets into plain sets with the same overlap.
        """
        occurrence_idx = concat_ranges(0, self.weights).astype(np.uint64)
        hashes = (
            np.repeat(self.elements, self.weights) + occurrence_idx * GOLDEN_RATIO_64
        )
        return np.repeat(self.owners, self.weights), hashes

    def digests(self) -> np.ndarray:
        """Return an order-independent digest of each multiset as two 64-bit hash sums."""
        sums = np.zeros((2, self.n_bags), np.uint64)
        hashes = self.elements
        for digest_half in sums:
            hashes = mix64(hashes)
            np.add.at(digest_half, self.owners, hashes * self.weights.astype(np.uint64))
        return sums.T


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Build a multiset of hashed, lowercased word shingles for each text.

    A text with fewer than ``shingle_size`` words becomes a single shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    hashes = words.hashes()
    starts, bag_ids = words.windows(shingle_size)
    short_text_ids = np.flatnonzero(words.counts < shingle_size)
    short_text_buffers = (
        hashes[words.offsets[i] : words.offsets[i + 1]].tobytes()
        for i in short_text_ids
    )
    short_text_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, short_text_buffers), np.uint64
    )
    shingles = np.concatenate(
        [sliding_hashes(hashes, shingle_size)[starts], short_text_hashes]
    )
    bag_ids = np.concatenate([bag_ids, short_text_ids])
    order = np.argsort(shingles + bag_ids.astype(np.uint64) * GOLDEN_RATIO_64)
    bag_ids = bag_ids[order]
    shingles = shingles[order]
    run_starts, weights = runs(bag_ids, shingles)
    return Bags(len(texts), bag_ids[run_starts], shingles[run_starts], weights)


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute one signature row of ``n_slots`` 64-bit values per multiset."""
    min_times = np.full((bags.n_bags, n_slots), np.inf)
    is_pending = bags.sizes > 0
    thresholds = n_slots * (np.log(n_slots) + 2) / np.maximum(bags.sizes, 1)
    while is_pending.any():
        pending_idx = np.flatnonzero(is_pending[bags.owners])
        pending_bags = Bags(bags.n_bags, *(column[pending_idx] for column in bags[1:]))
        levels = map(
            np.concatenate, zip(*_iter_active_levels(pending_bags, thresholds))
        )
        for bag_ids, draws, times in _iter_poisson_points(*levels, thresholds):
            slots = (
                (draws & _POSITION_MASK) * np.uint64(n_slots) >> _POSITION_BITS
            ).view(np.int64)
            flat_idx = bag_ids * n_slots + slots
            np.minimum.at(min_times.reshape(-1), flat_idx.ravel(), times.ravel())
        # A slot at or past the threshold is not final: an unsampled point could arrive earlier.
        is_pending &= min_times.max(axis=1) >= thresholds
        thresholds *= 2
    return min_times.view(np.uint64)


def _iter_active_levels(
    bags: Bags, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bag ids, seeds and first arrival times for levels with a point before the threshold."""
    n_intervals = np.frexp(bags.weights - 1)[1] + 1
    entry_idx = np.repeat(np.arange(len(n_intervals)), n_intervals)
    high = 1 << concat_ranges(0, n_intervals)
    low = high >> 1
    seeds = mix64(bags.elements[entry_idx] + mix64(high.astype(np.uint64)))
    times = _exponential(seeds) / (high - low)
    while len(entry_idx):
        is_active = (low < bags.weights[entry_idx]) & (
            times < thresholds[bags.owners[entry_idx]]
        )
        leaf_idx = np.flatnonzero(is_active & (high - low == 1))
        yield bags.owners[entry_idx[leaf_idx]], seeds[leaf_idx], times[leaf_idx]
        split_idx = np.flatnonzero(is_active & (high - low > 1))
        entry_idx, low, high, seeds, times = (
            x[split_idx] for x in (entry_idx, low, high, seeds, times)
        )
        # One half inherits the point. The process is memoryless, so the other restarts at its time.
        middle = (low + high) >> 1
        in_lower = (seeds & np.uint64(1)).astype(bool)
        entry_idx, times = np.tile(entry_idx, 2), np.tile(times, 2)
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
        seeds = mix64(np.concatenate([seeds - GOLDEN_RATIO_64, ~seeds]))
        wait_times = _exponential(seeds) / (high - low)
        times += np.where(np.concatenate([in_lower, ~in_lower]), 0, wait_times)


def _iter_poisson_points(
    bag_ids: np.ndarray, seeds: np.ndarray, times: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bag ids, random draws and arrival times until every process passes its threshold.

    Points are sampled in growing batches. Waiting times are still summed sequentially, so arrival
    times are bit-identical regardless of how the input is sliced.
    """
    n_drawn = 0
    while len(bag_ids):
        batch_size = 1 + n_drawn // 3
        seed_offsets = (
            np.arange(n_drawn + 1, n_drawn + 1 + batch_size, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        draws = mix64(seed_offsets[:, None] + seeds)
        arrivals = np.vstack([times, _exponential(draws)])
        for previous, current in pairwise(arrivals):
            current += previous
        yield bag_ids, draws, arrivals[:-1]
        active_idx = np.flatnonzero(arrivals[-1] < thresholds[bag_ids])
        bag_ids = bag_ids[active_idx]
        seeds = seeds[active_idx]
        times = arrivals[-1][active_idx]
        n_drawn = n_drawn + batch_size


def _exponential(draws: np.ndarray) -> np.ndarray:
    """Convert the high bits of random draws to exponential waiting times with rate 1."""
    return -np.log(((draws >> _POSITION_BITS).view(np.int64) + 0.5) * 2.0**-40)

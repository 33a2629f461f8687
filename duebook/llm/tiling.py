"""Greedy string tiling of two token lists by running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1
_MARKED = 0


class Tile(NamedTuple):
    """A contiguous token span common to both lists."""

    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(
    item: Sequence[Hashable], doc: Sequence[Hashable], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common span of unmarked tokens, down to length ``min_match``.

    Tiles never overlap and may appear in a different order in each list. Ties in length are
    broken by earliest position in ``item``, then in ``doc``.
    """
    token_ids = {token: token_id for token_id, token in enumerate(item, 1)}
    left = [token_ids[token] for token in item]
    right = [token_ids.get(token, _MARKED) for token in doc]
    tiles = []
    lengths = range(min_match, min(len(left), len(right)) + 1)
    while cutoff := bisect_left(
        lengths, True, key=lambda n: not any(_iter_matches(left, right, n))
    ):
        for tile in _iter_matches(left, right, lengths[cutoff - 1]):
            tiles.append(tile)
            left[tile.item_start : tile.item_start + tile.length] = [
                _MARKED
            ] * tile.length
            right[tile.doc_start : tile.doc_start + tile.length] = [
                _MARKED
            ] * tile.length
        lengths = lengths[: cutoff - 1]
    return tiles


def _iter_matches(left: list[int], right: list[int], length: int) -> Iterator[Tile]:
    """Yield the first match for each span of ``left``, respecting marks added during iteration."""
    starts_by_hash = defaultdict(list)
    for start, hash_value in _rolling_hashes(right, length):
        starts_by_hash[hash_value].append(start)
    for start, hash_value in list(_rolling_hashes(left, length)):
        if hash_value in starts_by_hash and _MARKED not in (
            span := left[start : start + length]
        ):
            matches = (
                right_start
                for right_start in starts_by_hash[hash_value]
                if right[right_start : right_start + length] == span
            )
            if (right_start := next(matches, None)) is not None:
                yield Tile(start, right_start, length)


def _rolling_hashes(tokens: list[int], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window of ``length`` unmarked tokens."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    hash_value = unmarked_count = 0
    for i, token in enumerate(tokens):
        if token == _MARKED:
            hash_value = unmarked_count = 0
            continue
        unmarked_count += 1
        outgoing_term = (
            tokens[i - length] * outgoing_weight if unmarked_count > length else 0
        )
        hash_value = (hash_value * _BASE + token - outgoing_term) % _MODULUS
        if unmarked_count >= length:
            yield i - length + 1, hash_value

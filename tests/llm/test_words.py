"""Tests for word tokenization and array helpers against pure-Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.arrays import sliding_minima
from duebook.llm.batches import slice_bounds
from duebook.llm.words import count_characters, split_normalized_words, split_words

TEXTS = st.lists(st.text("ab \t\n\x0b\x1c\x00 é.", max_size=40), min_size=2, max_size=6)
fast_settings = settings(max_examples=60, deadline=None, database=None)


@fast_settings
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    sliced = pa.array(texts)[1:]
    words = split_words(sliced)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts[1:]]
    assert words.lists().to_pylist() == expected
    assert words.count_distinct(words.hashes()).tolist() == [
        len(set(row)) for row in expected
    ]
    assert count_characters(sliced, ".").tolist() == [
        text.count(".") for text in texts[1:]
    ]


def test_word_hash_depends_on_every_byte_and_ignores_context():
    tokens = [
        f"{'a' * left}b{'a' * right}" for left in range(20) for right in range(20)
    ]
    forward_hashes = split_words(pa.array([" ".join(tokens)])).hashes()
    reversed_hashes = split_words(pa.array(tokens[::-1])).hashes()
    assert (
        len(set(forward_hashes)) == len(tokens)
        and forward_hashes.tolist() == reversed_hashes.tolist()[::-1]
    )


def test_normalized_words_ignore_case_and_punctuation():
    words = split_normalized_words(pa.array(["„Größe“—GRÖSSE,x_1!", "…", ""]))
    assert words.lists().to_pylist() == [["grösse", "grösse", "x", "1"], [], []]


@fast_settings
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minima(values, window_size):
    expected = [
        min(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    assert sliding_minima(np.array(values), window_size).tolist() == expected


def test_slices_cover_every_row_once():
    bounds = slice_bounds(pa.array(["x" * 9000, None, "", "y" * 3000] * 5), limit=8000)
    assert [row for start, end in bounds for row in range(start, end)] == list(
        range(20)
    )
    assert len(bounds) >= 5

"""Tests for greedy string tiling and benchmark leak detection against brute-force references."""

import re
from collections import Counter
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.decontamination import (
    DecontaminationConfig,
    find_benchmark_leaks,
    contamination,
)
from duebook.llm.tiling import greedy_string_tiling
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_words,
    read_rows,
    table,
    text,
)

TOKENS = st.lists(st.sampled_from("abc"), max_size=25)


def brute_force_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    for length in range(len(item), min_match - 1, -1):
        for item_pos, doc_pos in product(
            range(len(item) - length + 1), range(len(doc) - length + 1)
        ):
            if item[item_pos : item_pos + length] == doc[doc_pos : doc_pos + length]:
                tiles.append((item_pos, doc_pos, length))
                item[item_pos : item_pos + length], doc[doc_pos : doc_pos + length] = [
                    1
                ] * length, [2] * length
    return tiles


@settings(max_examples=300, deadline=None, database=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_tiling_marks_longest_matches_first(item, doc, min_match):
    assert greedy_string_tiling(item, doc, min_match) == brute_force_tiles(
        item, doc, min_match
    )


def test_leaks_match_all_pairs_tiling(spark, tmp_path, small_dir):
    shared_prefix = text(1, 8)
    items = read_rows(small_dir, "benchmark", "item_id", "text")
    items += [(100 + n, f"{shared_prefix} {text(10 + n, 4 + n)}") for n in range(12)]
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    rows += [
        (900, f"{text(2, 20)} {shared_prefix}"),
        (901, f"{text(21, 5)} and {shared_prefix}"),
    ]

    def tokenize(content):
        return re.findall(r"[^\W_]+", content.casefold())

    expected = {}
    tokenized_items = [(item_id, tokenize(content)) for item_id, content in items]
    for doc_id, content in rows:
        doc = tokenize(content)
        doc_ngrams = set(zip(doc, doc[1:], doc[2:], doc[3:]))
        for item_id, item in tokenized_items:
            if doc_ngrams.intersection(zip(item, item[1:], item[2:], item[3:])):
                tiles = greedy_string_tiling(item, doc, 4)
                if 2 * sum(tile.length for tile in tiles) >= len(item):
                    expected[doc_id, item_id] = tiles
    benchmark = table(spark, items, item_id="int64", text="string")
    leaks = find_benchmark_leaks(documents(spark, tmp_path, rows), benchmark).collect()
    assert len(expected) > 10 and {row[:2]: row.tiles for row in leaks} == expected


def test_flags_reordered_passages_but_not_edge_case_rows(spark, tmp_path):
    item = generate_words(1, 40)
    shuffled = " ".join(item[25:] + generate_words(2, 9) + item[12:25] + item[:12])
    contaminated = {
        1: f"{text(3, 50)} {shuffled.upper().replace(' ', '!! ')}",
        2: f"{text(4, 100_000)} {' '.join(item[:20])}",
    }
    clean = [
        (3, " ".join(item[:19] * 5)),
        (4, " ".join(reversed(item))),
        (5, "too short"),
    ]
    rows = [
        *contaminated.items(),
        *contaminated.items(),
        *clean,
        *make_edge_case_rows(),
    ]
    items = [
        (7, text(1, 40)),
        (7, text(1, 40)),
        (9, text(1, 40)),
        (8, None),
        (None, "too short"),
    ]
    benchmark = table(spark, items, item_id="int64", text="string")
    report = contamination(documents(spark, tmp_path, rows), benchmark).collect()
    assert Counter(row.doc_id for row in report) == Counter(
        doc_id for doc_id, _ in rows
    )
    flagged = Counter(tuple(row) for row in report if row[1:] != (False, 0, None, 0.0))
    assert flagged == {(1, True, 2, 7, 1.0): 2, (2, True, 2, 7, 0.5): 2}


def test_document_containing_entire_benchmark_leaks_every_item(spark, tmp_path):
    items = [(n, text(n, 40)) for n in range(3000)]
    docs = documents(spark, tmp_path, [(1, " ".join(content for _, content in items))])
    benchmark = table(spark, items, item_id="int64", text="string")
    leaks = find_benchmark_leaks(
        docs, benchmark, DecontaminationConfig(block_items=700)
    ).collect()
    actual = sorted((row.item_id, row.tiles) for row in leaks)
    assert actual == [(n, [(0, 40 * n, 40)]) for n, _ in items]

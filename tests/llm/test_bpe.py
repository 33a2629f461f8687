"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from duebook.llm.bpe import (
    SPLIT_PATTERN,
    BytePairModel,
    decode_tokens,
    encode_documents,
    pre_tokenize,
)
from duebook.llm.jobs import RANK_FILE, load_tokenizer, token_round_trip
from tests.llm.support import documents, make_edge_case_rows, read_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def encode():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference.encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tmp_path, encode):
    code_points = [
        *range(0x530),
        0x1680,
        0x180E,
        *range(0x2000, 0x2070),
        *range(0x3000, 0x3100),
    ]
    rows = make_edge_case_rows() + [
        (1, "It's  they'LL \n\n\t x  1234567 <|endoftext|> <unk> ▁ aaaaaaa   "),
        (
            2,
            "".join(
                f"a{chr(code_point)} {chr(code_point) * 2}1"
                for code_point in code_points
            ),
        ),
        (3, "\U000323b0's \u0558'll 1\U00011de0't"),
    ]
    model = load_tokenizer()
    encoded = encode_documents(documents(spark, tmp_path, rows), model)
    result = encoded.select("*", decode_tokens(F.col("token_ids"), model)).collect()
    assert Counter(
        (doc_id, tuple(ids), bytes(decoded)) for doc_id, ids, decoded in result
    ) == Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    reference = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=SINGLE_BYTES, special_tokens={}
    )
    matches = pre_tokenize(pa.array([text]), pattern).strings.to_pylist()
    assert (
        set(matches) ^ set(reference.decode(reference.encode_ordinary(text))) == set()
    )


def test_sample_document_digests_match_tiktoken(spark, small_dir, encode):
    expected = set()
    for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text"):
        ids = encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.add((doc_id, len(ids), *digests))
    assert set(map(tuple, token_round_trip(spark, small_dir).collect())) == expected


def test_in_vocabulary_pre_token_skips_merges_and_ties_merge_leftmost(spark, tmp_path):
    model = BytePairModel.from_ranks(SINGLE_BYTES | {b"aa": 256, b"xyz": 257})
    encoded = encode_documents(
        documents(spark, tmp_path, [(1, "xyz"), (2, "aaaxyz")]), model
    )
    assert dict(encoded.collect()) == {1: [257], 2: [256, *b"axyz"]}


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTES | {b"aa": 300}])
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError):
        BytePairModel.from_ranks(ranks)

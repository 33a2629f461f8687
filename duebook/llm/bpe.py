"""Byte-level BPE using a SentencePiece model serialized directly from a rank file.

SentencePiece merges characters, always choosing the adjacent pair that forms the highest-scoring
piece. With one character per byte, the negated rank as the score and no normalization, this exactly
matches the rank file's merge order. Texts are pre-tokenized first, and each distinct pre-token in a
slice is encoded once. Decoding maps the piece characters back to bytes. No training or shuffle is
needed; the model, whose size depends only on the vocabulary, is shipped in the task closure.
"""

import base64
import struct
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from duebook.llm.arrays import counts_to_offsets
from duebook.llm.batches import to_list_array, to_object_array, iter_batch_slices
from duebook.llm.corpus import sanitize_text
from duebook.llm.words import Words

# Matches contractions, then words, numbers and symbols with any leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The regex module recognizes them, but tiktoken treats
# them as unassigned and splits them like symbols.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARACTER = "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _NEWER_CODE_POINTS) + "]"
_PLACEHOLDER_SYMBOL = "#"

# Map byte b to U+0100 + b, a range that SentencePiece does not treat specially.
_CODE_POINT_OFFSET = 0x100
_BYTE_TO_CHAR = {byte: _CODE_POINT_OFFSET + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}
_REMEMBERED_PRE_TOKENS = 150_000
_REMEMBERED_LENGTH = 32

# Field numbers and enum values of SentencePiece's ModelProto.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN = 2
_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


@dataclass(frozen=True)
class BytePairModel:
    """A serialized SentencePiece model and its pre-tokenizer pattern. Piece ids equal BPE ranks."""

    proto: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairModel":
        """Load a local ``.tiktoken`` file with one base64 token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls.from_ranks(ranks, pattern)

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "BytePairModel":
        """Build a model from ranks, which must be contiguous from 0 and cover all 256 bytes."""
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must count from 0 without gaps")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte needs a rank")
        pieces = [
            _encode_protobuf_field(_PIECE_TEXT, _bytes_to_unicode(token).encode())
            + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
            for rank, token in enumerate(sorted(ranks, key=ranks.get))
        ]
        pieces.append(
            _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
            + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN)
        )
        disabled_flags = (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACES,
            _ESCAPE_WHITESPACES,
        )
        normalizer_fields = [
            _encode_protobuf_field(_NORMALIZER_NAME, b"identity"),
            *(_encode_protobuf_field(flag, 0) for flag in disabled_flags),
        ]
        fields = [
            *(_encode_protobuf_field(_PIECES, piece) for piece in pieces),
            _encode_protobuf_field(
                _TRAINER_SPEC, _encode_protobuf_field(_MODEL_TYPE, _BPE)
            ),
            _encode_protobuf_field(_NORMALIZER_SPEC, b"".join(normalizer_fields)),
        ]
        return cls(b"".join(fields), pattern)


def encode_documents(
    docs: DataFrame, model: BytePairModel, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row. Null or empty text gives an empty array.

    There are no special tokens; text that looks like one is encoded as ordinary text.
    ``round_trip`` adds a ``decoded`` bytes column without starting a second Python worker.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model.proto)
        encode_pre_token = _make_pre_token_encoder(processor)
        decode = _make_decoder(processor)
        for batch in iter_batch_slices(batches):
            pre_tokens = pre_tokenize(batch["text"], model.pattern)
            unique_pre_tokens, indices = pre_tokens.dictionary()
            encoded = list(map(encode_pre_token, to_object_array(unique_pre_tokens)))
            ids_per_pre_token = pa.array(encoded, pa.list_(pa.int32())).take(indices)
            token_ids = to_list_array(
                ids_per_pre_token.flatten(),
                ids_per_pre_token.offsets.to_numpy()[pre_tokens.offsets],
            )
            decoded = {"decoded": decode(token_ids)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids, **decoded}
            )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    schema = "doc_id bigint, token_ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return texts_df.mapInArrow(encode_batches, schema)


def pre_tokenize(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> Words:
    """Split each text into pre-tokens matching ``pattern``, using Unicode 16 character classes."""
    splitter = regex.compile(pattern)

    def split_text(text: str, needs_masking: bool) -> list[str]:
        if not needs_masking:
            return splitter.findall(text, concurrent=False)
        masked = pc.replace_substring_regex(
            text, _NEWER_CHARACTER, _PLACEHOLDER_SYMBOL
        ).as_py()
        return [
            text[match.start() : match.end()] for match in splitter.finditer(masked)
        ]

    has_newer_chars = to_object_array(pc.match_substring_regex(texts, _NEWER_CHARACTER))
    matches = [
        pa.array(pre_tokens, pa.string())
        for pre_tokens in map(split_text, to_object_array(texts), has_newer_chars)
    ]
    return Words(pa.concat_arrays(matches), counts_to_offsets(list(map(len, matches))))


def decode_tokens(token_ids: Column, model: BytePairModel) -> Column:
    """Decode token ids to bytes. Null decodes to empty bytes; unknown ids raise an error."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            _make_decoder(SentencePieceProcessor(model_proto=model.proto)), batches
        )

    return decode(token_ids)


def _make_decoder(
    processor: SentencePieceProcessor,
) -> Callable[[pa.ListArray], pa.Array]:
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    token_bytes = pa.array(
        [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces]
    )

    def decode(token_ids: pa.ListArray) -> pa.Array:
        offsets = counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            to_list_array(token_bytes.take(token_ids.flatten()), offsets), b""
        )

    return decode


def _make_pre_token_encoder(
    processor: SentencePieceProcessor,
) -> Callable[[str], tuple[int, ...]]:
    """Create a pre-token encoder with a bounded cache.

    Entries are never evicted, since frequent pre-tokens tend to appear early.
    """
    unk_id, cache = processor.unk_id(), {}

    def encode(pre_token: str) -> tuple[int, ...]:
        if (ids := cache.get(pre_token)) is None:
            characters = _bytes_to_unicode(pre_token.encode())
            # An in-vocabulary pre-token is a single token, even if no merge sequence produces it.
            piece_id = processor.piece_to_id(characters)
            ids = (
                (piece_id,)
                if piece_id != unk_id
                else tuple(processor.encode(characters))
            )
            if (
                len(cache) < _REMEMBERED_PRE_TOKENS
                and len(pre_token) <= _REMEMBERED_LENGTH
            ):
                cache[pre_token] = ids
        return ids

    return encode


def _bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )

"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python overhead."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.arrays import GOLDEN_RATIO_64, mix64, counts_to_offsets, concat_ranges
from duebook.llm.batches import to_list_array

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"
_BLANK_ASCII_SEPARATORS = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Tokenized texts, where the words of text ``i`` are ``strings[offsets[i]:offsets[i + 1]]``."""

    strings: pa.Array
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Build an instance from pre-tokenized texts."""
        return cls(lists.flatten(), counts_to_offsets(lists.value_lengths().to_numpy()))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        content, byte_offsets = raw_bytes(self.strings)
        uint64_view = np.ndarray(
            len(content) + 1, "<u8", content + bytes(8), strides=(1,)
        )
        lengths = np.diff(byte_offsets)
        hashes = mix64(
            uint64_view[byte_offsets[:-1]] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_block_counts)
        block_offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = (
            uint64_view[byte_offsets[word_indices] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(blocks) + block_offsets.astype(np.uint64))
        )
        return mix64(hashes + (lengths + 1).astype(np.uint64) * GOLDEN_RATIO_64)

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and row index of every sliding word window within a text."""
        counts = np.maximum(self.counts - window_size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def count_marked(self, mask: np.ndarray | pa.Array) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def count_distinct(self, hashes: np.ndarray) -> np.ndarray:
        """Count the distinct word ``hashes`` in each text."""
        row_bits = len(self.offsets).bit_length() + 1
        packed_keys = np.sort(
            self.owners << 64 - row_bits
            | (hashes >> np.uint64(row_bits)).view(np.int64)
        )
        row_indices = packed_keys[np.diff(packed_keys, prepend=-1) > 0] >> 64 - row_bits
        return np.bincount(row_indices, minlength=len(self.counts))

    def select(self, mask: np.ndarray) -> "Words":
        """Return only the words where ``mask`` is true."""
        if mask.all():
            return self
        return Words(
            self.strings.filter(mask), counts_to_offsets(self.count_marked(mask))
        )

    def lists(self) -> pa.ListArray:
        """Return one list of words per text."""
        return to_list_array(self.strings, self.offsets)

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        return pc.binary_join(self.lists(), " ")


def split_words(texts: pa.Array) -> Words:
    r"""The matches of ``[^\x20\x09-\x0D]+``, unchanged."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    tokens = Words.from_lists(pc.ascii_split_whitespace(trimmed))
    return tokens.select(pc.binary_length(tokens.strings).to_numpy() > 0)


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens, case-folding ``ß`` to ``ss``."""
    casefolded = pc.replace_substring_regex(pc.utf8_lower(texts), "ß", "ss")
    normalized = pc.replace_substring_regex(casefolded, _NON_ASCII_SEPARATOR, " ")
    return split_words(translate_bytes(normalized, _BLANK_ASCII_SEPARATORS))


def raw_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and their boundary offsets."""
    _, offsets_buffer, data_buffer = strings.cast(pa.string()).buffers()
    byte_offsets = counts_to_offsets(pc.binary_length(strings).to_numpy())
    if not byte_offsets[-1]:
        return b"", byte_offsets
    start = np.frombuffer(offsets_buffer, np.int32)[strings.offset]
    return data_buffer.slice(start, byte_offsets[-1]).to_pybytes(), byte_offsets


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Apply a ``bytes.translate`` table, which must only remap ASCII characters to ASCII."""
    content, byte_offsets = raw_bytes(texts)
    buffers = map(
        pa.py_buffer, (byte_offsets.astype(np.int32), content.translate(table))
    )
    return pa.StringArray.from_buffers(len(texts), *buffers)


def count_characters(texts: pa.Array, characters: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each text."""
    content, byte_offsets = raw_bytes(texts)
    mask = content.translate(bytes(chr(byte) in characters for byte in range(256)))
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), byte_offsets)
    )

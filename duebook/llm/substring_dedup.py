"""Substring deduplication across documents, using super-k-mer partitioning.

A window's minimiser is its lowest-ranked word n-gram in hash order, so equal windows have equal
minimisers and adjacent windows usually share one. Consecutive windows with the same minimiser (a
super-k-mer) are shuffled to that minimiser's bucket as one compressed string, about a sixteenth of
the words in the individual windows. Each bucket sorts its windows by hash and compares candidate
matches word for word, so hash collisions cannot cause false removals.

Three optimisations limit bucket skew. Windows that duplicate an earlier document in the same slice
are resolved map-side, so their text is not shuffled. The corpus's most frequent n-grams rank last
in the minimiser order, so a frequent line does not send all the distinct windows around it to one
bucket. Finally, a window made up only of frequent n-grams belongs to a frequent passage, so its
bucket is salted, and a small second pass compares only the first occurrences from each salt.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    coverage_mask,
    counts_to_offsets,
    runs,
    sliding_hashes,
    sliding_minima,
)
from duebook.llm.batches import to_list_array, to_object_array, iter_batch_slices
from duebook.llm.corpus import KEY_TYPE, select_keyed_texts
from duebook.llm.scratch import materialize_result
from duebook.llm.words import Words, split_words
from duebook.operators.joins import lookup_join

WINDOW_WORDS = 50

_MINIMISER_WORDS = 5
_COMMON_RUNS = 1 << 16
_COMMON_IN_SLICE = 4
_CELL_MASK = (1 << 22) - 1
_PHRASEBOOK_BYTES = 64 << 10
_PHRASEBOOK_SAMPLES = 2000
_SAMPLE_CHARS = 1000
_NUM_SALT_BUCKETS = 1024
_SUPER_KMER_SCHEMA = (
    f"key {KEY_TYPE}, start bigint, end bigint, minimiser bigint, packed binary"
)


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text`` and the removed ``spans``
    for each row. Remaining words are joined by single spaces; spans are half-open word index ranges.

    A word is removed if it is part of ``window_size`` consecutive words that also appear in a
    document with a smaller id. Windows are matched against the original input. Repeats within a
    document, or between rows with the same id, remove nothing. Rows with a null id are excluded
    from matching.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            words, spans = split_words(batch["text"]), batch["spans"]
            doc_offsets = words.offsets[pc.list_parent_indices(spans).to_numpy()]
            starts, ends = (
                doc_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
            )
            is_removed = coverage_mask(starts, ends, len(words.strings))
            remaining_words = words.select(~is_removed)
            yield pa.record_batch(
                {
                    "doc_id": batch["key"].field("doc_id"),
                    "n_words": words.counts,
                    "n_removed": words.counts - remaining_words.counts,
                    "text": remaining_words.joined(),
                    "spans": _merged_spans(words, is_removed),
                }
            )

    spans = F.collect_set(F.struct("start", "end")).alias("spans")
    spans_by_doc = repeated_spans(docs, window_size).groupBy("key").agg(spans)
    return lookup_join(select_keyed_texts(docs), spans_by_doc, ["key"]).mapInArrow(
        remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, text string,"
        " spans array<struct<start: bigint, end: bigint>>",
    )


def repeated_spans(docs: DataFrame, window_size: int = WINDOW_WORDS) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of each word span to remove. Spans may overlap."""
    texts = select_keyed_texts(docs.filter(F.col("doc_id").isNotNull()))
    compression_dict = _build_compression_dictionary(texts)

    def find_duplicates(buckets: DataFrame) -> DataFrame:
        sorted_df = buckets.sortWithinPartitions("minimiser", "key.doc_id")
        return sorted_df.mapInArrow(
            lambda batches: _find_repeated_spans(
                batches, window_size, compression_dict
            ),
            _SUPER_KMER_SCHEMA,
        )

    salted_pass = materialize_result(
        find_duplicates(
            _repartition_with_salt(
                _build_super_kmers(texts, window_size, compression_dict)
            )
        ),
        "repeated-spans",
    )
    is_duplicate = F.col("packed").isNull()
    merge_pass = find_duplicates(
        salted_pass.filter(~is_duplicate).repartition("minimiser")
    )
    return (
        salted_pass.union(merge_pass).filter(is_duplicate).select("key", "start", "end")
    )


def find_repeated_windows(
    words: Words, word_hashes: np.ndarray, doc_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """Flag each of ``words.windows(window_size)`` that also appears in a text with a smaller id.

    ``word_hashes`` only groups candidates; matches are verified by comparing the words.
    """
    starts, row_indices = words.windows(window_size)
    window_hashes = sliding_hashes(word_hashes, window_size)[starts]
    is_duplicate = np.zeros(len(starts), bool)
    order = np.argsort(window_hashes)
    while len(order):
        _, counts = runs(window_hashes[order])
        order = order[np.repeat(counts > 1, counts)]
        counts = counts[counts > 1]
        group_starts = counts_to_offsets(counts)[:-1]
        candidate_starts = starts[order]
        candidate_ids = doc_ids[row_indices[order]]
        is_match = _equal_windows(
            words,
            candidate_starts,
            np.repeat(candidate_starts[group_starts], counts),
            window_size,
        )
        min_ids = np.minimum.reduceat(
            np.where(is_match, candidate_ids, np.iinfo(np.int64).max), group_starts
        )
        is_duplicate[order] = is_match & (candidate_ids > np.repeat(min_ids, counts))
        # Regroup hash collisions: windows that differ from the first window of their group.
        order = order[~is_match]
    return is_duplicate


def _equal_windows(
    words: Words, starts: np.ndarray, reference_starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Test windows for pairwise equality. ``reference_starts`` must be a subset of ``starts``."""
    is_covered = coverage_mask(starts, starts + window_size, len(words.strings))
    codes = np.zeros(len(is_covered), np.int32)
    codes[is_covered] = words.select(is_covered).dictionary()[1]
    pair_indices = np.flatnonzero(starts != reference_starts)
    left = starts[pair_indices]
    right = reference_starts[pair_indices]
    differs = np.zeros(len(pair_indices), bool)
    for offset in range(window_size):
        differs |= codes[offset:][left] != codes[offset:][right]
    return np.bincount(pair_indices[differs], minlength=len(starts)) == 0


def _build_super_kmers(
    texts: DataFrame, window_size: int, compression_dict: bytes
) -> DataFrame:
    """Group consecutive windows by ``minimiser``, which is positive for a frequent n-gram.

    ``packed`` holds the compressed words, or is null if the windows are known duplicates.
    """
    ngram_size = min(_MINIMISER_WORDS, window_size)
    frequent_hashes = _find_frequent_ngrams(texts, ngram_size)

    def extract_super_kmers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_frequent = np.zeros(_CELL_MASK + 1, bool)
        is_frequent[frequent_hashes & _CELL_MASK] = True
        zstd_dict = zstandard.ZstdCompressionDict(compression_dict)
        compress = zstandard.ZstdCompressor(
            level=1, dict_data=zstd_dict, write_dict_id=False
        ).compress
        for batch in iter_batch_slices(batches):
            words = split_words(batch["text"])
            doc_ids = batch["key"].field("doc_id").to_numpy()
            starts, row_indices = words.windows(window_size)
            word_hashes = words.hashes()
            is_duplicate = find_repeated_windows(
                words, word_hashes, doc_ids, window_size
            )
            ngram_hashes = sliding_hashes(word_hashes, ngram_size).view(np.int64)
            ranks = np.where(
                is_frequent[ngram_hashes & _CELL_MASK],
                np.abs(ngram_hashes),
                -np.abs(ngram_hashes),
            )
            minimisers = sliding_minima(ranks, window_size - ngram_size + 1)[starts]
            minimisers = np.where(is_duplicate, doc_ids[row_indices], minimisers)
            run_starts, run_lengths = runs(row_indices, is_duplicate, minimisers)
            span_starts = starts[run_starts]
            span_ends = starts[run_starts] + run_lengths + window_size - 1
            text, byte_offsets = _join_words(words)
            byte_ranges = zip(
                byte_offsets[span_starts].tolist(),
                byte_offsets[span_ends].tolist(),
                is_duplicate[run_starts].tolist(),
            )
            compressed = [
                None if skip else compress(text[start:end])
                for start, end, skip in byte_ranges
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices[run_starts]),
                    "start": span_starts - words.offsets[row_indices[run_starts]],
                    "end": span_ends - words.offsets[row_indices[run_starts]],
                    "minimiser": minimisers[run_starts],
                    "packed": pa.array(compressed, pa.binary()),
                }
            )

    return texts.mapInArrow(extract_super_kmers, _SUPER_KMER_SCHEMA)


def _repartition_with_salt(super_kmers: DataFrame) -> DataFrame:
    """Repartition by minimiser, salting frequent n-grams by document to limit skew."""
    salt = F.when(F.col("minimiser") > 0, F.pmod(F.xxhash64("key"), _NUM_SALT_BUCKETS))
    return super_kmers.repartition("minimiser", salt)


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], window_size: int, compression_dict: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from a stream of super-k-mers sorted by minimiser and id.

    When a bucket continues into the next slice, only rows with a first occurrence are carried over.
    For buckets that may be salted, those rows are also yielded, with their ``packed`` words.
    """
    zstd_dict = zstandard.ZstdCompressionDict(compression_dict)
    decompress = zstandard.ZstdDecompressor(dict_data=zstd_dict).decompress

    def process_batch(
        rows: pa.RecordBatch, has_more: bool
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        words = split_words(
            pa.array(map(decompress, to_object_array(rows["packed"])), pa.string())
        )
        doc_ids = rows["key"].field("doc_id").to_numpy()
        is_duplicate = find_repeated_windows(
            words, words.hashes(), doc_ids, window_size
        )
        starts, row_indices = words.windows(window_size)
        run_starts, run_lengths = runs(row_indices, is_duplicate)
        run_starts, run_lengths = (
            run_starts[is_duplicate[run_starts]],
            run_lengths[is_duplicate[run_starts]],
        )
        span_rows = row_indices[run_starts]
        span_starts = (
            rows["start"].to_numpy()[span_rows]
            + starts[run_starts]
            - words.offsets[span_rows]
        )
        minimisers = rows["minimiser"].to_numpy()
        null_payloads = pa.nulls(len(span_rows), pa.binary())
        span_columns = [
            rows["key"].take(span_rows),
            span_starts,
            span_starts + run_lengths + window_size - 1,
        ]
        duplicates = pa.record_batch(
            [*span_columns, minimisers[span_rows], null_payloads], schema=rows.schema
        )
        has_first_occurrence = (
            np.bincount(row_indices[~is_duplicate], minlength=len(rows)) > 0
        )
        in_open_bucket = (minimisers == minimisers[-1:]) & has_more
        merge_candidates = rows.filter(
            has_first_occurrence & ~in_open_bucket & (minimisers > 0)
        )
        return pa.concat_batches([duplicates, merge_candidates]), rows.filter(
            has_first_occurrence & in_open_bucket
        )

    buffer, flush_threshold = [], 0
    for batch in iter_batch_slices(batches, "packed"):
        yield batch.filter(batch["packed"].is_null())
        buffer.append(batch.filter(batch["packed"].is_valid()))
        if sum(map(len, buffer)) > flush_threshold:
            output, carryover = process_batch(pa.concat_batches(buffer), has_more=True)
            yield output
            # Buffer as many new rows as were carried over to keep a large bucket's cost linear.
            buffer = [carryover]
            flush_threshold = 2 * len(carryover)
    if buffer:
        yield process_batch(pa.concat_batches(buffer), has_more=False)[0]


def _find_frequent_ngrams(texts: DataFrame, ngram_size: int) -> np.ndarray:
    """Return a bounded set of the most frequent n-gram hashes, used only to balance partitions."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            words = split_words(batch["text"])
            hashes = np.sort(
                sliding_hashes(words.hashes(), ngram_size)[words.windows(ngram_size)[0]]
            )
            run_starts, counts = runs(hashes)
            is_frequent = counts >= _COMMON_IN_SLICE
            yield pa.record_batch(
                {
                    "run": hashes[run_starts[is_frequent]].view(np.int64),
                    "n": counts[is_frequent],
                }
            )

    counts = texts.select("text").mapInArrow(count_ngrams, "run bigint, n bigint")
    totals = counts.groupBy("run").agg(F.sum("n").alias("n"))
    return (
        totals.orderBy(F.desc("n"), "run")
        .limit(_COMMON_RUNS)
        .toArrow()["run"]
        .to_numpy()
    )


def _build_compression_dictionary(texts: DataFrame) -> bytes:
    """Train a zstd dictionary for short strings. It affects only speed and size, not results."""
    rows = texts.select(F.right("text", F.lit(_SAMPLE_CHARS))).take(_PHRASEBOOK_SAMPLES)
    samples = [" ".join(text.split()).encode() for (text,) in rows]
    if sum(map(len, samples)) < 2 * _PHRASEBOOK_BYTES:
        return b""
    return zstandard.train_dictionary(
        _PHRASEBOOK_BYTES, samples, k=200, d=6, level=1
    ).as_bytes()


def _join_words(words: Words) -> tuple[bytes, np.ndarray]:
    """Return all words joined by single spaces, and the byte offset of each word."""
    joined = words._replace(offsets=words.offsets[[0, -1]]).joined()
    lengths = pc.binary_length(words.strings).to_numpy()
    return joined.cast(pa.binary())[0].as_py(), counts_to_offsets(lengths + 1)


def _merged_spans(words: Words, is_removed: np.ndarray) -> pa.ListArray:
    row_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    run_starts, run_lengths = runs(row_indices, is_removed)
    run_starts, run_lengths = (
        run_starts[is_removed[run_starts]],
        run_lengths[is_removed[run_starts]],
    )
    starts = run_starts - words.offsets[row_indices[run_starts]]
    spans = pa.StructArray.from_arrays([starts, starts + run_lengths], ["start", "end"])
    return to_list_array(spans, np.searchsorted(run_starts, words.offsets))

"""Detect benchmark contamination in documents using greedy string tiling.

A document is contaminated by a benchmark item if tiles (non-overlapping matching token spans of a
minimum length) cover enough of the item. Tiles can match in any order, so detection is robust to
reordered sentences and scattered edits. Tokens are case-folded alphanumeric sequences.

Every tile contains a seed, an n-gram of the minimum match length. A fixed-size Bloom filter over
the benchmark's seeds reduces each document to an excerpt of the tokens that could be in a tile,
which avoids shuffling full texts. Excerpts are joined to items on their seeds, and each candidate
pair is tiled exactly. An excerpt's candidate items are processed in blocks, so a page that
reproduces a whole benchmark is not rescanned for each item.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from duebook.llm.arrays import concat_ranges, sliding_hashes
from duebook.llm.batches import to_list_array, iter_batch_slices
from duebook.llm.corpus import (
    KEY_TYPE,
    drop_documents,
    select_keyed_texts,
    sanitize_text,
)
from duebook.llm.scratch import MaterializeFunction, scratch_tables, materialize_result
from duebook.llm.tiling import greedy_string_tiling
from duebook.llm.words import split_normalized_words
from duebook.operators.joins import lookup_join

_FILTER_WORDS = 1 << 21
_EPSILON = 1e-9
_TILES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["item_start", "doc_start", "length"], pa.int64()))
)
_TILED_ITEMS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "size": pa.int64(), "tiles": _TILES_TYPE})
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for contamination detection.

    Tiles have at least ``min_match`` tokens and together must cover ``min_coverage`` of an item.
    Each document is compared with up to ``block_items`` items at a time, which trades memory
    against shuffle volume without affecting results.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    block_items: int = 2_000


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` per document row and leaked item.

    Tile offsets and lengths are in tokens. Items with fewer than ``min_match`` tokens, including
    null and empty items, never match. Duplicate benchmark rows count once; IDs may be null.
    """
    with scratch_tables(docs.sparkSession, "leaks") as materialize:
        _, leaks = _find_contaminated_pairs(docs, benchmark, config, materialize)
        return materialize_result(
            leaks.select("key.doc_id", "item_id", "coverage", "tiles"), "leaks"
        )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and leaked item count (``n_items``).

    ``item_id`` and ``coverage`` describe the leaked item with the highest coverage, with ties
    broken by smallest ID. They are null and 0 for clean documents. Null and empty documents are
    always clean.
    """
    with scratch_tables(docs.sparkSession, "leaks") as materialize:
        excerpts, leaks = _find_contaminated_pairs(docs, benchmark, config, materialize)
        best_match = F.min(
            F.struct((-F.col("coverage")).alias("rank"), "item_id", "coverage")
        )
        leak_stats = leaks.groupBy("row").agg(
            F.count("*").alias("n_items"), best_match.alias("best")
        )
        report = excerpts.join(leak_stats, "row", "left").select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        )
        return materialize_result(report, "contamination")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop rows contaminated by any benchmark item, preserving all columns."""
    with scratch_tables(docs.sparkSession, "leaks") as materialize:
        _, leaks = _find_contaminated_pairs(docs, benchmark, config, materialize)
        return drop_documents(
            docs, materialize_result(leaks.select("key").distinct(), "contaminated")
        )


def _find_contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig,
    materialize: MaterializeFunction,
) -> tuple[DataFrame, DataFrame]:
    """Return every row's excerpt and the (row, item) pairs that meet the coverage threshold."""
    items = materialize(_tokenize_benchmark(benchmark, config.min_match), "items")
    excerpts = materialize(
        _extract_candidate_excerpts(docs, items, config.min_match), "excerpts"
    )
    candidates = excerpts.filter(F.size("seeds") > 0)
    item_rank = F.row_number().over(Window.partitionBy("row").orderBy("item"))
    blocks = (
        candidates.select("row", F.explode(F.array_distinct("seeds")).alias("seed"))
        .join(_prefix_filter_seeds(items, config), "seed")
        .select("row", "item")
        .distinct()
        .withColumn("block", F.ceil(item_rank / config.block_items))
        .join(items.drop("seeds"), "item")
        .groupBy("row", "block")
        .agg(F.collect_list(F.struct("item_id", "item_tokens")).alias("items"))
        .join(candidates.drop("seeds"), "row")
    )

    @F.arrow_udf(from_arrow_type(_TILED_ITEMS_TYPE))
    def compute_tiles(*columns: pa.Array) -> pa.Array:
        rows = ([cell.as_py() for cell in row] for row in zip(*columns))
        return pa.array(
            [list(_tile_block(*row, config.min_match)) for row in rows],
            _TILED_ITEMS_TYPE,
        )

    tiled = materialize(
        blocks.select(
            "row", "key", F.inline(compute_tiles("items", "tokens", "places"))
        ),
        "tiled",
    )
    n_matched_tokens = F.aggregate(
        "tiles.length", F.lit(0).cast("bigint"), lambda total, n: total + n
    )
    scored_pairs = tiled.withColumn("coverage", n_matched_tokens / F.col("size"))
    return excerpts, scored_pairs.filter(
        F.col("coverage") >= config.min_coverage - _EPSILON
    )


def _tokenize_benchmark(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            words = split_normalized_words(batch["text"])
            starts, _ = words.windows(ngram_size)
            seeds = sliding_hashes(words.hashes(), ngram_size)[starts].view(np.int64)
            list_columns = [
                words.lists(),
                to_list_array(seeds, np.searchsorted(starts, words.offsets)),
            ]
            yield pa.record_batch(
                [batch["item_id"], *list_columns], ["item_id", "item_tokens", "seeds"]
            )

    return (
        benchmark.select(F.col("item_id").cast("bigint"), sanitize_text().alias("text"))
        .distinct()
        .mapInArrow(
            tokenize, "item_id bigint, item_tokens array<string>, seeds array<bigint>"
        )
        .withColumn("item", F.monotonically_increasing_id())
    )


def _extract_candidate_excerpts(
    docs: DataFrame, items: DataFrame, ngram_size: int
) -> DataFrame:
    """Return each row's ``seeds`` that pass the Bloom filter and the ``tokens`` they cover.

    ``places`` holds the tokens' positions in the document. The filter has 2^27 bits regardless of
    benchmark size; a higher fill ratio only increases the false positive rate.
    """
    sparse_filter = (
        items.select(F.explode("seeds").alias("seed"))
        .groupBy(F.pmod(F.shiftright("seed", 6), _FILTER_WORDS).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits"))
        .toArrow()
    )
    filter_indices, filter_masks = (
        column.to_numpy() for column in sparse_filter.columns
    )

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitset = np.zeros(_FILTER_WORDS, np.int64)
        bitset[filter_indices] = filter_masks
        for batch in iter_batch_slices(batches):
            words = split_normalized_words(batch["text"])
            starts, _ = words.windows(ngram_size)
            seeds = sliding_hashes(words.hashes(), ngram_size)[starts].view(np.int64)
            hits = np.flatnonzero(
                bitset[(seeds >> 6) & (_FILTER_WORDS - 1)] >> (seeds & 63) & 1
            )
            token_indices = np.unique(
                concat_ranges(starts[hits], np.full(len(hits), ngram_size))
            )
            offsets = np.searchsorted(token_indices, words.offsets)
            positions = token_indices - np.repeat(words.offsets[:-1], np.diff(offsets))
            seed_offsets = np.searchsorted(starts[hits], words.offsets)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "seeds": to_list_array(seeds[hits], seed_offsets),
                    "tokens": to_list_array(words.strings.take(token_indices), offsets),
                    "places": to_list_array(positions, offsets),
                }
            )

    schema = f"key {KEY_TYPE}, seeds array<bigint>, tokens array<string>, places array<bigint>"
    excerpts = select_keyed_texts(docs).mapInArrow(extract_excerpts, schema)
    return excerpts.withColumn("row", F.monotonically_increasing_id())


def _prefix_filter_seeds(items: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Drop each item's most frequent seeds, provided they alone cannot reach ``min_coverage``.

    Any leak must contain at least one remaining seed. This prevents a phrase shared by many items
    from joining all of them to every document that contains it.
    """
    seeds = items.select(
        "item",
        F.size("item_tokens").alias("size"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    seeds_with_counts = lookup_join(
        seeds, seeds.groupBy("seed").count(), ["seed"], "inner"
    )
    token_position = F.explode(
        F.sequence("start", F.col("start") + config.min_match - 1)
    )
    min_tokens = F.greatest(
        F.ceil(F.col("size") * (config.min_coverage - _EPSILON)), F.lit(1)
    )
    frequency_window = Window.partitionBy("item").orderBy(F.desc("limit"))
    frequency_limits = (
        seeds_with_counts.withColumn("token", token_position)
        .groupBy("item", "size", "token")
        .agg(F.max("count").alias("limit"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") == min_tokens)
        .select("item", "limit")
    )
    prefix_seeds = seeds_with_counts.join(frequency_limits, "item").filter(
        F.col("count") <= F.col("limit")
    )
    return prefix_seeds.select("item", "seed").distinct()


def _tile_block(
    items: list[dict], tokens: list[str], positions: list[int], min_match: int
) -> Iterator[dict]:
    """Tile each item against only the excerpt tokens covered by that item's seeds."""
    starts_by_seed = defaultdict(list)
    for start, seed in enumerate(_iter_ngrams(tokens, min_match)):
        starts_by_seed[seed].append(start)
    for item in items:
        item_tokens = item["item_tokens"]
        hits = (
            i
            for seed in set(_iter_ngrams(item_tokens, min_match))
            for i in starts_by_seed.get(seed, ())
        )
        matched_indices = sorted(
            {i + offset for i in hits for offset in range(min_match)}
        )
        excerpt = [tokens[i] for i in matched_indices], [
            positions[i] for i in matched_indices
        ]
        tiles = _tile_excerpt(item_tokens, *excerpt, min_match)
        yield {"item_id": item["item_id"], "size": len(item_tokens), "tiles": tiles}


def _iter_ngrams(tokens: list[str], ngram_size: int) -> Iterator[tuple[str, ...]]:
    return zip(*(tokens[offset:] for offset in range(ngram_size)))


def _tile_excerpt(
    item_tokens: list[str], tokens: list[str], positions: list[int], min_match: int
) -> list:
    """Tile an excerpt and map the tile offsets back to document positions.

    A sentinel is inserted wherever tokens were omitted so that no tile spans a gap.
    """
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    gapped_tokens = np.insert(np.array(tokens, object), gaps, None)
    doc_positions = np.insert(positions, gaps, -1)
    tiles = greedy_string_tiling(item_tokens, gapped_tokens, min_match)
    return [
        tile._replace(doc_start=int(doc_positions[tile.doc_start])) for tile in tiles
    ]

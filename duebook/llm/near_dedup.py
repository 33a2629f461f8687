"""Near-duplicate clustering with BagMinHash, LSH banding and exact multiset intersection.

Two texts share an edge if the weighted Jaccard similarity of their word shingles meets a threshold,
and a cluster is a connected component. LSH banding puts likely matches in the same bucket. Every
pair in a bucket is then either compared or safely pruned without materializing a list of candidate
pairs: texts are compared in bounded-size blocks, and each block returns only a spanning forest.

1. Collapse texts with identical shingles into one node.
2. Partition nodes into blocks, co-locating those that share buckets. This resolves small groups,
   and large groups of mutual near-duplicates, at linear cost.
3. Resolve buckets that still span clusters and blocks. Oversized buckets, caused by boilerplate,
   are replaced using an exact prefix filter. Nodes are then compared with the blocks holding their
   remaining candidates. Only a large group of texts that all just miss the threshold is quadratic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.arrays import mix64, runs
from duebook.llm.bagminhash import Bags, build_shingle_bags, compute_signatures
from duebook.llm.batches import to_list_array, iter_batch_slices
from duebook.llm.corpus import (
    KEY_TYPE,
    mark_canonical_rows,
    keep_documents,
    select_keyed_texts,
)
from duebook.llm.prefix_filter import build_prefix_buckets
from duebook.llm.scratch import MaterializeFunction, scratch_tables, materialize_result
from duebook.operators.components import connected_components
from duebook.operators.joins import semi_join, lookup_join

_EPSILON = 1e-6
_MAX_MATRIX_CELLS = 4 << 20


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and partitioning settings for near-duplicate detection.

    Banding misses a pair with a probability of ``(1 - similarity ** band_rows) ** bands``, which
    is 5 in a million at the threshold. The last three settings only trade memory against shuffles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    block_shingles: int = 300_000
    block_texts: int = 750
    crowded_bucket: int = 32


def near_copies(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's min id), ``class_size`` and ``kept`` per row.

    Case and whitespace are ignored. Texts shorter than one shingle only match identical texts, and
    all texts without words, including nulls, form one cluster. Exactly one row per cluster is kept,
    even with duplicate rows: the one with the smallest id, nulls last.
    """
    return _cluster_near_duplicates(docs, config).select(
        "key.doc_id",
        F.col("keep_id").alias("class_id"),
        F.col("group_size").alias("class_size"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that :func:`near_copies` marks as kept, with all their columns."""
    return keep_documents(docs, _cluster_near_duplicates(docs, config).filter("kept"))


def cluster_by_similarity(bags: Bags, threshold: float) -> np.ndarray:
    """Cluster multisets by exact similarity and label each with its cluster's smallest index."""
    sizes = bags.sizes
    scaled_sizes = sizes * (threshold / (1 + threshold))
    adjacency = _pairwise_intersection_sizes(bags) >= scaled_sizes[:, None] + (
        scaled_sizes - _EPSILON
    )
    roots = np.arange(bags.n_bags)
    unvisited = adjacency.any(axis=0)
    while unvisited.any():
        frontier = root = unvisited.argmax(keepdims=True)
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _pairwise_intersection_sizes(bags: Bags) -> np.ndarray:
    """Compute all pairwise multiset intersection sizes by multiplying incidence matrices."""
    bag_indices, hashes = bags.occurrences()
    order = np.argsort(hashes)
    _, doc_freqs = runs(hashes[order])
    shared_freqs = doc_freqs[doc_freqs > 1]
    rows = bag_indices[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    columns = np.repeat(np.arange(len(shared_freqs)), shared_freqs)
    overlaps = np.zeros((bags.n_bags, bags.n_bags))
    chunk_size = max(1, _MAX_MATRIX_CELLS // bags.n_bags)
    for start in range(0, len(shared_freqs), chunk_size):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (bags.n_bags, min(chunk_size, len(shared_freqs) - start)), np.float32
        )
        incidence[rows[cells], columns[cells] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _cluster_near_duplicates(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    with scratch_tables(docs.sparkSession, "near-copies") as materialize:
        sketches = materialize(_compute_sketches(texts, config), "sketches")
        nodes = sketches.groupBy("digest").agg(F.min("row").alias("node"))
        node_sketches = sketches.withColumnRenamed("row", "node")
        members = materialize(
            _find_shared_buckets(node_sketches.join(nodes, "node", "left_semi")),
            "members",
        )
        locality_groups = _assign_locality_groups(members).join(
            node_sketches.select("node", "key", "load"), "node"
        )
        with_block_counts = _with_block_count(
            materialize(locality_groups, "families"), "family", config
        )
        with_texts = lookup_join(
            texts, with_block_counts, ["key"], "inner"
        ).dropDuplicates(["key"])
        candidates = materialize(with_texts.drop("key"), "candidates")
        roots = _find_cluster_roots(candidates, members, config, materialize)
        with_roots = lookup_join(sketches, nodes, ["digest"], "inner").join(
            roots, "node", "left"
        )
        clustered = with_roots.select(
            "key", "row", F.coalesce("root", "node").alias("root")
        )
        return mark_canonical_rows(
            materialize_result(clustered, "near-copy-classes"), "root"
        )


def _compute_sketches(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Compute each row's shingle ``digest``, block-sizing weight (``load``) and LSH ``buckets``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            bags = build_shingle_bags(batch["text"], config.shingle_words)
            signatures = compute_signatures(bags, config.bands * config.band_rows)
            buckets = np.arange(config.bands, dtype=np.uint64)
            for values in np.hsplit(signatures, config.band_rows):
                buckets = mix64(buckets + values)
            offsets = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": to_list_array(
                        bags.digests().ravel().view(np.int64), offsets * 2
                    ),
                    "load": np.maximum(
                        bags.sizes, config.block_shingles // config.block_texts
                    ),
                    "buckets": to_list_array(
                        buckets.ravel().view(np.int64), offsets * config.bands
                    ),
                }
            )

    schema = f"key {KEY_TYPE}, digest array<bigint>, load bigint, buckets array<bigint>"
    return texts.mapInArrow(sketch_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _find_shared_buckets(node_sketches: DataFrame) -> DataFrame:
    """Return members of multi-node buckets, with each bucket's smallest node as ``first``."""
    members = node_sketches.select("node", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    return lookup_join(
        members, sizes.filter(F.col("size") > 1).drop("size"), ["bucket"], "inner"
    )


def _assign_locality_groups(members: DataFrame) -> DataFrame:
    """Label each node with the smallest node within two bucket hops to co-locate most neighbours."""
    one_hop = members.withColumn(
        "first", F.min("first").over(Window.partitionBy("node"))
    )
    bucket_labels = one_hop.groupBy("bucket").agg(F.min("first").alias("family"))
    labelled = lookup_join(members, bucket_labels, ["bucket"], "inner")
    return labelled.groupBy("node").agg(F.min("family").alias("family"))


def _with_block_count(
    nodes: DataFrame, group_col: str, config: NearDedupConfig
) -> DataFrame:
    """Add ``parts``, the number of blocks to split each group into."""
    num_blocks = F.ceil(F.sum("load") / config.block_shingles).alias("parts")
    return lookup_join(
        nodes, nodes.groupBy(group_col).agg(num_blocks), [group_col], "inner"
    )


def _block_index(salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(salt)), F.col("parts"))


def _find_cluster_roots(
    candidates: DataFrame,
    members: DataFrame,
    config: NearDedupConfig,
    materialize: MaterializeFunction,
) -> DataFrame:
    """Return the ``root`` of each candidate's cluster."""
    # A second assignment with a different salt connects the blocks of a large locality group.
    block_indices = F.explode(
        F.array_distinct(F.array(_block_index(0), _block_index(1)))
    )
    assigned = candidates.select(
        "family", block_indices.alias("part"), F.col("node").alias("root"), "text"
    )
    components = connected_components(
        _find_similarity_edges(assigned, ["family", "part"], config)
    )
    initial_clusters = lookup_join(candidates, components, ["node"]).select(
        "node",
        "family",
        "load",
        F.coalesce("root", "node").alias("root"),
        F.xxhash64("family", _block_index()).alias("home"),
    )
    initial_clusters = materialize(initial_clusters, "placed")
    unresolved = materialize(
        _find_unresolved_buckets(members, initial_clusters), "contested"
    )
    if unresolved.isEmpty():
        return initial_clusters.select("node", "root")

    rebucketed = _split_oversized_buckets(
        unresolved, candidates, initial_clusters, config, materialize
    )
    blocks = materialize(
        _blocks(
            materialize(semi_join(initial_clusters, rebucketed, ["node"]), "open"),
            config,
        ),
        "blocks",
    )
    assigned = _assign_block_pairs(rebucketed, blocks).join(
        candidates.select("node", "text"), "node"
    )
    merged = connected_components(_find_similarity_edges(assigned, ["meeting"], config))
    joined = lookup_join(initial_clusters, merged.toDF("root", "merged"), ["root"])
    return joined.select("node", F.coalesce("merged", "root").alias("root"))


def _find_similarity_edges(
    texts: DataFrame, group_cols: list[str], config: NearDedupConfig
) -> DataFrame:
    """Compare texts within each group and return edges between the roots of connected texts."""

    def compute_edges(table: pa.Table) -> pa.Table:
        bags = build_shingle_bags(table["text"].combine_chunks(), config.shingle_words)
        src = table["root"].to_numpy()
        dst = src[cluster_by_similarity(bags, config.threshold)]
        return pa.table({"own": src[src != dst], "other": dst[src != dst]})

    grouped = texts.select(*group_cols, "root", "text").groupBy(*group_cols)
    return grouped.applyInArrow(compute_edges, "own bigint, other bigint")


def _find_unresolved_buckets(
    members: DataFrame, initial_clusters: DataFrame
) -> DataFrame:
    """Return members of buckets that span both multiple clusters and multiple blocks."""
    clustered_members = members.join(initial_clusters, "node")
    is_unresolved = (F.min("root") < F.max("root")) & (F.min("home") < F.max("home"))
    buckets = clustered_members.groupBy("bucket").agg(
        F.count("*").alias("size"), is_unresolved.alias("spans")
    )
    unresolved = lookup_join(members, buckets.filter("spans"), ["bucket"], "inner")
    return unresolved.select("bucket", "node", "size")


def _split_oversized_buckets(
    unresolved: DataFrame,
    candidates: DataFrame,
    initial_clusters: DataFrame,
    config: NearDedupConfig,
    materialize: MaterializeFunction,
) -> DataFrame:
    """Return unresolved buckets, replacing oversized ones with their members' prefix buckets."""
    is_oversized = F.col("size") > config.crowded_bucket
    to_rebucket = semi_join(candidates, unresolved.filter(is_oversized), ["node"])
    num_blocks = to_rebucket.agg(F.ceil(F.sum("load") / config.block_shingles)).first()[
        0
    ]
    if not num_blocks:
        return unresolved
    members = materialize(
        build_prefix_buckets(
            to_rebucket, config.shingle_words, config.threshold, num_blocks
        ),
        "prefixes",
    )
    return materialize(
        unresolved.filter(~is_oversized).union(
            _find_unresolved_buckets(members, initial_clusters)
        ),
        "rivals",
    )


def _blocks(nodes: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Partition nodes into blocks by locality group, giving large clusters dedicated blocks.

    A cluster's dedicated blocks have a negative ``group`` and need no comparison with each other.
    """
    is_large = F.col("parts") > 1
    group = F.when(is_large, -1 - F.col("root")).otherwise(F.col("family"))
    grouped = _with_block_count(nodes, "root", config).select(
        "node", "root", "load", group.alias("group")
    )
    return (
        _with_block_count(grouped, "group", config)
        .withColumn("part", _block_index())
        .drop("load")
    )


def _assign_block_pairs(unresolved: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each node's block with every block holding one of its candidates, as ``meeting``."""
    members = unresolved.join(blocks, "node")
    is_dedicated = F.col("group") < 0
    target_blocks = members.groupBy(
        "bucket",
        F.col("group").alias("host"),
        F.when(is_dedicated, 0).otherwise(F.col("part")).alias("first_part"),
        F.when(is_dedicated, F.col("parts") - 1)
        .otherwise(F.col("part"))
        .alias("last_part"),
    ).agg(F.when(F.min("root") == F.max("root"), F.min("root")).alias("only_root"))
    source_block = F.struct("group", "part")
    target_block = F.struct(
        F.col("host").alias("group"), F.col("host_part").alias("part")
    )
    return (
        members.join(target_blocks, "bucket")
        .filter(~F.col("root").eqNullSafe(F.col("only_root")))
        .select("node", "root", "group", "part", "host", "first_part", "last_part")
        .distinct()
        .withColumn("host_part", F.explode(F.sequence("first_part", "last_part")))
        .select(
            "node",
            "root",
            F.sort_array(F.array(source_block, target_block)).alias("meeting"),
        )
    )

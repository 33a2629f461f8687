"""Jobs that run each operator on the full tables in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as
``<name>.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import warc
from duebook.llm.bpe import BytePairModel, encode_documents
from duebook.llm.corpus import read_corpus_table
from duebook.llm.decontamination import contamination
from duebook.llm.exact_dedup import find_exact_duplicates
from duebook.llm.html_text import extract_main_text
from duebook.llm.labels import is_held_out, training_labels
from duebook.llm.near_dedup import near_copies
from duebook.llm.quality import score_quality
from duebook.llm.sharding import assign_shards
from duebook.llm.substring_dedup import remove_repeated_passages
from duebook.llm.toxicity import REJECT_THRESHOLD, train_toxicity
from duebook.workspace import new_scratch_path, temporary_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def load_tokenizer(tokenizer_dir: str | None = None) -> BytePairModel:
    """Load the multilingual BPE tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return BytePairModel.from_rank_file(f"{resolved_dir}/{RANK_FILE}")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_copies(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of the kept text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, map_dir: str | None = None, shards: int = 16
) -> DataFrame:
    """Assign documents to shards of similar byte size; ``slot`` is the position within the shard.

    Reuse the same ``map_dir`` to update the stored assignment instead of creating a new one.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return assign_shards(
        docs, map_dir or new_scratch_path(spark, "slot-maps"), shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity probability and whether it is rejected."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = train_toxicity(docs, training_labels(spark, data_dir)).score(docs)
    return scored.select("document.doc_id", "score").select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= REJECT_THRESHOLD).cast("int").alias("predicted"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate and markup."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_ids = F.col("token_ids")
    return encode_documents(
        docs, load_tokenizer(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as indexed WARC files to a new ``output_dir`` and read the records back."""
    output_dir = output_dir or new_scratch_path(spark, "web-archives")
    with temporary_folder(spark, "whole-file-archives") as staging_dir:
        warc.write_archives(
            read_corpus_table(spark, data_dir, "pages"), f"{staging_dir}/pages"
        )
        warc.normalize_archives(spark, f"{staging_dir}/pages", output_dir)
    return warc.resolve_captures(
        warc.read_records(warc.read_index(spark, output_dir), output_dir)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the leaked item with the highest coverage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, training_labels(spark, data_dir)).select(
        "doc_id",
        (F.col("score") >= 0.5).alias("kept"),
        "score",
        "text_score",
        "metadata_score",
        is_held_out().alias("held_out"),
    )

"""Corpus pipeline: remove toxic, duplicate and contaminated documents, then tokenize the rest.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Its output is written as Parquet to shared storage and read back as the next stage's ``docs``.
Filter stages preserve all input columns. Null text is treated as an empty string, repeated rows
are treated as duplicates, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.bpe import encode_documents
from duebook.llm.corpus import read_corpus_table
from duebook.llm.decontamination import drop_contaminated
from duebook.llm.exact_dedup import drop_exact_duplicates
from duebook.llm.jobs import load_tokenizer
from duebook.llm.labels import training_labels
from duebook.llm.near_dedup import drop_near_duplicates
from duebook.llm.scratch import scratch_tables, materialize_result
from duebook.llm.toxicity import drop_toxic, train_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and the SHA-256 of its decoded bytes."""
    return encode_documents(docs, load_tokenizer(), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("byte_bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the remaining documents, tokenized."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (encode_stage_name, encode_stage) = STAGES
    with scratch_tables(spark, "corpus") as materialize:
        for stage_name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), stage_name)
        return materialize_result(encode_stage(spark, docs, sf_dir), encode_stage_name)

"""Helpers to read corpus tables, build document keys, mark canonical rows and filter by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.scratch import configure_session
from duebook.operators.joins import anti_join, semi_join, lookup_join

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    configure_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(name), F.lit(""))


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and a text hash, as ids may be null or non-unique."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document ``key`` and sanitized ``text`` of each row."""
    return docs.select(document_key().alias("key"), sanitize_text().alias("text"))


def mark_canonical_rows(df: DataFrame, group_col: str) -> DataFrame:
    """Add each group's ``keep_id`` and ``group_size``, and flag its canonical row as ``kept``.

    ``df`` must be materialized and have a ``key`` and a unique ``row`` number. The canonical row
    has the smallest id (nulls last), with ties broken so that exactly one row per group is kept.
    """
    doc_id = F.col("key.doc_id")
    sort_key = F.struct(doc_id.isNull().alias("unnamed"), "key", "row")
    groups_df = df.groupBy(group_col).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    return lookup_join(df, groups_df, [group_col], "inner").select(
        *df.columns,
        F.col("first.key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def keep_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``key`` in ``keys_df``, preserving all columns."""
    return (
        semi_join(_wrap_with_key(docs), keys_df, ["key"])
        .dropDuplicates(["key"])
        .select("document.*")
    )


def drop_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``keys_df``, preserving all columns."""
    return anti_join(_wrap_with_key(docs), keys_df, ["key"]).select("document.*")


def _wrap_with_key(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("key"), F.struct("*").alias("document"))

"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.corpus import read_corpus_table
from duebook.operators.ordering import top_n_per_group

MAX_EXAMPLES = 20_000


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% evaluation holdout. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding held-out documents."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``df``, adding ``label_col`` as ``label``.

    ``df`` must have a ``key`` column. Rows are sampled by a hash of the document ID. Null IDs and
    labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. Rows are
    deduplicated by ID and by text so that duplicates are not overrepresented.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_examples)
    )
    joined = df.join(
        F.broadcast(sampled_labels), F.col("key.doc_id") == F.col("labelled_id")
    )
    unique_by_id = top_n_per_group(joined, ["labelled_id"], ["key"], 1, "place")
    unique_by_text = top_n_per_group(
        unique_by_id, ["key.text_hash"], [F.desc("label"), "key"], 1, "place"
    )
    return unique_by_text.select(*df.columns, "label")

"""Working folders under ``spark.checkpoint.dir``, the shared folder that the cluster names."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.storage import SharedPath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_get_scratch_root(spark)}/duebook/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory on shared storage and delete it on exit."""
    with SharedPath(spark, f"{_get_scratch_root(spark)}/duebook").temporary_child(
        purpose
    ) as temp_dir:
        yield str(temp_dir)


def materialize(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates the lineage, survives executor loss and lets several consumers reuse one
    computation. It also gives Spark accurate size statistics, so the initial plan broadcasts a
    small result. Columns in ``partition_by`` become partition directories and are returned last.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.conf.get("spark.master").startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="duebook-")

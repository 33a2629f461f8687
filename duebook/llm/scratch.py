"""Materialize intermediate tables on shared storage and reclaim their disk space."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from duebook.session import force_skew_join_optimization, default_settings
from duebook.workspace import materialize, temporary_folder

MaterializeFunction = Callable[[DataFrame, str], DataFrame]

# Once a step is materialized on shared storage, its shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_session(spark: SparkSession) -> None:
    """Force skew join optimization and cap the Arrow batch size, unless already configured.

    Several off-heap copies of each batch are held during the round trip to Python.
    """
    force_skew_join_optimization(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "3m")


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a result that outlives its operator and clean up its shuffle files."""
    configure_session(df.sparkSession)
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[MaterializeFunction]:
    """Yield ``materialize_table(df, name)``, which writes a table that is deleted on context exit.

    Materialized tables survive executor loss. Shuffle files are removed after each step, so a job
    needs disk space for its largest step rather than for all steps combined.
    """
    configure_session(spark)
    with temporary_folder(spark, purpose) as folder, default_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):

        def materialize_table(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{folder}/{name}", compression="zstd")
            return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

        yield materialize_table

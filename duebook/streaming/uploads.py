"""Streaming job that tracks each run's feed readiness as uploads arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.conditions import fill_null
from duebook.operators.joins import lookup_join
from duebook.sources.layouts import REQUIRED_FEEDS
from duebook.sources.versioned import VersionedTable
from duebook.streaming.runner import recompute_changed_keys, stream_table
from duebook.workspace import new_scratch_path

_ARRIVAL_SCHEMA = {
    "run_date": "date",
    "feed": "string",
    "received_at": "timestamp_ntz",
    "files": "bigint",
}
_READINESS_SCHEMA = {
    "run_date": "date",
    "deliveries": "bigint",
    "missing_feeds": "string",
    "ready_at": "timestamp_ntz",
    "late_deliveries": "bigint",
}


def run_readiness(arrivals: DataFrame) -> DataFrame:
    """Compute when each run had all required feeds; a null ``feed`` is not a delivery."""
    first_arrival = {
        feed: F.min(F.when(F.col("feed") == feed, F.col("received_at")))
        for feed in REQUIRED_FEEDS
    }
    missing = F.concat_ws(
        ",", *[F.when(ts.isNull(), feed) for feed, ts in first_arrival.items()]
    )
    readiness_df = arrivals.groupBy("run_date").agg(
        missing.alias("missing_feeds"),
        F.when(missing == "", F.greatest(*first_arrival.values())).alias("ready_at"),
    )
    delivery_count = F.when(F.col("feed").isNotNull(), F.col("files"))
    late_count = F.when(F.col("received_at") > F.col("ready_at"), delivery_count)
    return (
        lookup_join(arrivals, readiness_df, ["run_date"])
        .groupBy(*readiness_df.columns)
        .agg(
            fill_null(F.sum(delivery_count), 0).alias("deliveries"),
            fill_null(F.sum(late_count), 0).alias("late_deliveries"),
        )
    )


def maintain_feed_readiness(files: DataFrame, output_dir: str) -> DataFrame:
    """Maintain each run's readiness from a stream of uploads without decoding them."""
    spark = files.sparkSession
    is_valid_delivery = F.col("feed").isin(*REQUIRED_FEEDS) & (F.length("content") > 0)
    arrivals = files.select(
        "run_date",
        F.when(is_valid_delivery, F.col("feed")).alias("feed"),
        "received_at",
    )

    def count_files(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("files"))

    facts = VersionedTable(spark, f"{output_dir}/arrivals", _ARRIVAL_SCHEMA)
    results = VersionedTable(spark, f"{output_dir}/run_readiness", _READINESS_SCHEMA)
    return recompute_changed_keys(
        arrivals, count_files, facts, run_readiness, results, ["run_date"]
    )


def stream_feed_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report when each run has received all seven input feeds, and which are still missing."""
    files = stream_table(spark, data_dir, "feed_files")
    return maintain_feed_readiness(
        files, output_dir or new_scratch_path(spark, "readiness")
    )

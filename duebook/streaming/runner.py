"""Read tables as streams and apply each micro-batch to its target tables exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import month_start
from duebook.operators.columns import union_feeds
from duebook.operators.joins import anti_join, semi_join
from duebook.session import force_skew_join_optimization, cached
from duebook.sources.parquet import require_columns_in_every_file
from duebook.sources.schemas import TABLE_SCHEMAS, to_ddl
from duebook.sources.storage import SharedPath
from duebook.sources.versioned import VersionedTable

Transform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[str, DataFrame], None]

FILES_PER_BATCH = 2_000

# By default Spark skips files over a week older than the newest, which can include moved files.
_MAX_FILE_AGE = "36500d"
_DEDUP_STATE_SCHEMA = {"digest": "binary", "month": "date"}


def read_parquet_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a directory or glob using the named table's declared schema."""
    force_skew_join_optimization(spark)
    schema = TABLE_SCHEMAS[name]
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(to_ddl(schema)).parquet(path).select(*schema)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream.

    A file with a missing column would yield nulls and never be reprocessed, so it is rejected
    before the stream starts. Replace or remove the file, then restart to resume from the checkpoint.
    """
    path = f"{data_dir}/{name}.parquet"
    # The file source accepts only directories and globs, so express a single file as a glob.
    source = (
        f"{data_dir}/{{{name}.parquet}}" if SharedPath(spark, path).is_file() else path
    )
    stream = read_parquet_stream(spark, source, name)
    require_columns_in_every_file(spark, path, stream.schema)
    return stream


def process_available_batches(
    stream: DataFrame, table: VersionedTable, handler: BatchHandler
) -> DataFrame:
    """Process all available micro-batches and return the contents of ``table``.

    ``handler`` receives each batch along with the commit ID to use when writing to ``table``.
    If Spark replays a batch after a restart, it is skipped when that ID is already committed.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_id = f"batch-{batch_id}"
        if not table.has(commit_id):
            handler(commit_id, batch_df)

    writer = stream.writeStream.foreachBatch(on_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=f"{table.path}/checkpoint").awaitTermination()
    return table.read()


def process_deduplicated_batches(
    stream: DataFrame, table: VersionedTable, handler: BatchHandler
) -> DataFrame:
    """Like :func:`process_available_batches`, but deduplicate rows within and across batches.

    Each row's SHA-256 is stored in a state table partitioned by month of ``posted_at``, so a batch
    reads only the months it contains. Unlike Spark's state store, this table is not tied to a
    fixed partition count, and duplicates are combined map-side before the shuffle.
    """
    path = f"{table.path}/delivered"
    state_table = VersionedTable(table.spark, path, _DEDUP_STATE_SCHEMA, F.col("month"))
    row_json = F.to_json(
        F.array(*[F.col(name).cast("string") for name in stream.columns])
    )
    dedup_cols = {
        "digest": F.unhex(F.sha2(row_json, 256)),
        "month": month_start("posted_at"),
    }

    def process_new_rows(commit_id: str, batch_df: DataFrame) -> None:
        hashed_df = batch_df.distinct().withColumns(dedup_cols)
        seen_df = state_table.read(
            state_table.periods_of(batch_df.withColumns(dedup_cols))
        )
        with cached(hashed_df.join(seen_df, "digest", "left_anti")) as new_df:
            if not table.has(commit_id):
                handler(commit_id, new_df.select(*stream.columns))
            # Commit the dedup state last so a retried batch does not drop its rows as duplicates.
            state_table.append(commit_id, new_df.hint("rebalance", "month"))

    process_available_batches(stream, state_table, process_new_rows)
    return table.read()


def aggregate_incrementally(
    stream: DataFrame,
    table: VersionedTable,
    aggregate_fn: Transform,
    keys: Sequence[str],
) -> DataFrame:
    """Aggregate each deduplicated micro-batch and add it to the stored totals by key."""
    sums = [F.sum(name).alias(name) for name in table.schema if name not in keys]

    def process_batch(commit_id: str, batch_df: DataFrame) -> None:
        batch_totals = aggregate_fn(batch_df)
        table.merge(
            commit_id,
            lambda existing: union_feeds(existing, batch_totals)
            .groupBy(*keys)
            .agg(*sums),
        )

    return process_deduplicated_batches(stream, table, process_batch)


def recompute_changed_keys(
    stream: DataFrame,
    aggregate_fn: Transform,
    fact_table: VersionedTable,
    recompute_fn: Transform,
    result_table: VersionedTable,
    keys: Sequence[str],
) -> DataFrame:
    """Maintain non-additive results that late data can update or retract.

    Each micro-batch is aggregated into the append-only ``fact_table``. Results for the affected
    keys are then recomputed from all their facts. Both tables must use the same ``period``
    partition expression, and it must be determined by ``keys``.
    """

    def process_batch(commit_id: str, batch_df: DataFrame) -> None:
        with cached(aggregate_fn(batch_df)) as updates:
            # Rebalance to avoid small files, since every later batch rereads the facts.
            fact_table.append(commit_id, updates.hint("rebalance"))
            periods = fact_table.periods_of(updates)
            recomputed = recompute_fn(
                semi_join(fact_table.read(periods), updates, keys)
            )
            result_table.merge(
                commit_id,
                lambda existing: union_feeds(
                    anti_join(existing, updates, keys), recomputed
                ),
                periods,
            )

    return process_available_batches(stream, result_table, process_batch)

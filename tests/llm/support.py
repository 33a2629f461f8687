"""Helpers for building small test corpora. All text here is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"key row document kept score label features probability raw node size shard payload".split(),
    *("text_hash", "digest", "recipe", "fold", "metadata", "spans", "odd.name"),
)


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate deterministic random words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdgkmnpvzaeiou", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def make_edge_case_rows() -> list[Row]:
    """Return nulls, blanks, duplicate rows and IDs, non-Latin text and texts longer than a slice."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (None, None),
        (None, text(9004, 70)),
        (9005, text(9005, 70)),
        (9005, text(9005, 70)),
        (9005, text(9006, 70)),
        (-9007, "日本語 の文。 \U0001f600 \x00 ẞİ"),
        (9008, text(9008, 300_000)),
        (9009, "x" * 20_000),
    ]


def table(spark: SparkSession, rows: Iterable[Sequence], **types: str) -> DataFrame:
    schema = pa.schema(types)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, r)) for r in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, base_dir, rows: Sequence[Row], files: int = 3
) -> DataFrame:
    """Build a multi-file documents DataFrame with null metadata and conflicting extra columns."""
    path = base_dir / f"documents-{len(list(base_dir.iterdir()))}"
    path.mkdir()
    types = dict(
        doc_id="int64", text="string", lang="string", source="string", n_chars="int64"
    )
    for part in range(files):
        records = [dict(zip(types, row)) for row in rows[part::files]]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(types)), path / f"{part}.parquet"
        )
    return with_conflicting_columns(spark.read.parquet(str(path)))


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        table(spark, rows, page_id="int64", url="string", html="string")
    )


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))

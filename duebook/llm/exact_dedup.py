"""Exact deduplication by content-defined chunk recipes, in built-in functions only.

A text is cut into chunks at places that its own content picks, so a passage is cut alike wherever
it stands. The distinct chunks get short identifiers, which are verified against the chunks' bytes.
A document's recipe is its ordered list of identifiers, and two texts are equal exactly if their
recipes are. Text crosses the network once, as chunks of bounded size that each task has already
deduplicated; documents are then grouped by recipes that are about a fiftieth of their size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.corpus import document_key, mark_canonical_rows, keep_documents
from duebook.llm.scratch import materialize_result

ChunkIdFunction = Callable[[Column], Column]

# White space other than a lone blank, which is left alone because it is by far the commonest.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
# A piece runs up to the next sentence mark, or for 1,024 characters where there is none.
_SEGMENT_PATTERN = r"(?s).[^.!?。]{0,1023}"
_MEAN_PIECES, _MAX_PIECES = 12, 256


def short_hash(chunk: Column) -> Column:
    """A 128-bit identifier, which only a deliberate collision defeats."""
    return F.unhex(F.md5(chunk))


def strong_hash(chunk: Column) -> Column:
    """A 256-bit identifier."""
    return F.unhex(F.sha2(chunk, 256))


CHUNK_ID_FUNCTIONS = (short_hash, strong_hash)


def normalized_text() -> Column:
    """``text`` with each run of ASCII white space made one blank, untrimmed; null is empty."""
    return F.regexp_replace(F.coalesce("text", F.lit("")), _WHITESPACE_PATTERN, " ")


def split_into_chunks(normalized: Column) -> Column:
    """Cut a normalized text into chunks that concatenate to it.

    A chunk ends before a piece whose hash says so, and is forced to end after many pieces whose
    hashes do not. Line feeds can mark the cuts because a normalized text holds none.
    """

    def marked(piece: Column, place: Column) -> Column:
        cut = (F.pmod(F.xxhash64(piece), _MEAN_PIECES) == 0) | (
            place % _MAX_PIECES == 0
        )
        return F.when(cut & (place > 0), F.concat(F.lit("\n"), piece)).otherwise(piece)

    pieces = F.regexp_extract_all(normalized, F.lit(_SEGMENT_PATTERN), 0)
    return F.split(F.array_join(F.transform(pieces, marked), ""), "\n")


def build_chunk_store(
    docs: DataFrame, identify: ChunkIdFunction = short_hash
) -> DataFrame:
    """Every distinct ``chunk`` of the corpus with its ``chunk_id``."""
    chunks = docs.select(F.explode(split_into_chunks(normalized_text())).alias("chunk"))
    return chunks.distinct().select(identify(F.col("chunk")).alias("chunk_id"), "chunk")


def select_chunk_id_function(
    docs: DataFrame, choices: Sequence[ChunkIdFunction] = CHUNK_ID_FUNCTIONS
) -> ChunkIdFunction:
    """The first choice that gives no two chunks one identifier, or else the chunks' own bytes."""
    for identify in choices:
        uses = build_chunk_store(docs, identify).groupBy("chunk_id").count()
        if materialize_result(
            uses.filter(F.col("count") > 1), "chunk-collisions"
        ).isEmpty():
            return identify
    return lambda chunk: chunk.cast("binary")


def chunk_recipes(docs: DataFrame, identify: ChunkIdFunction) -> DataFrame:
    """Each row's ``key``, ``recipe`` of chunk identifiers and ``text_sha256``."""
    texts = docs.select(document_key().alias("key"), normalized_text().alias("text"))
    return texts.select(
        "key",
        F.transform(split_into_chunks(F.col("text")), identify).alias("recipe"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def find_exact_duplicates(
    docs: DataFrame, identifiers: Sequence[ChunkIdFunction] = CHUNK_ID_FUNCTIONS
) -> DataFrame:
    """Per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they differ only in their runs of white space; null equals empty. Exactly
    one row of each group is kept, also if rows repeat: that with the smallest id, nulls last.
    """
    return _group_exact_duplicates(docs, identifiers).select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that :func:`exact_copies` keeps, with all their columns."""
    return keep_documents(
        docs, _group_exact_duplicates(docs, CHUNK_ID_FUNCTIONS).filter("kept")
    )


def _group_exact_duplicates(
    docs: DataFrame, identifiers: Sequence[ChunkIdFunction]
) -> DataFrame:
    recipes = chunk_recipes(docs, select_chunk_id_function(docs, identifiers))
    numbered = recipes.withColumn("row", F.monotonically_increasing_id())
    return mark_canonical_rows(materialize_result(numbered, "chunk-recipes"), "recipe")

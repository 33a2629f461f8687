"""Fuzzy matching of IDs at edit distance 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.joins import semi_join


def find_one_edit_matches(input_ids: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return distinct ``(typed, known)`` pairs that differ by one insertion, deletion or substitution.

    Both inputs have a single string column. Strings one edit apart become equal after deleting a
    character from one of them, or from both at the same position, so the join key is the position
    and the remaining string. A known ID shares a join key with at most one other ID per character
    of the alphabet.
    """
    known_ids = known_ids.toDF("known").distinct()
    # Prefilter by length: pasted free text is far longer than any ID, and its variants cost quadratic work.
    candidate_lengths = F.sequence(F.length("known") - 1, F.length("known") + 1)
    candidates = semi_join(
        input_ids.toDF("typed").distinct().withColumn("length", F.length("typed")),
        known_ids.select(F.explode(candidate_lengths).alias("length")),
        ["length"],
    )
    position = F.col("position")
    remainder = F.col("remainder")
    input_id = F.col("typed")
    substitution = (position, remainder)
    deletion = (position, input_id)
    insertion = (F.lit(0), remainder)
    return (
        _deletion_variants(candidates, "typed", first=1, beyond_end=1)
        .select(
            "typed",
            F.stack(F.lit(3), *substitution, *deletion, *insertion).alias(
                "position", "remainder"
            ),
        )
        .join(
            _deletion_variants(known_ids, "known", first=0, beyond_end=0),
            ["position", "remainder"],
        )
        .filter(input_id != F.col("known"))
        .select("typed", "known")
        .distinct()
    )


def _deletion_variants(
    df: DataFrame, name: str, first: int, beyond_end: int
) -> DataFrame:
    """Generate each string's single-character deletions; an out-of-range ``position`` deletes nothing."""
    positions = F.sequence(F.lit(first), F.length(name) + beyond_end)
    position = F.col("position")
    remainder = F.concat(F.left(name, position - 1), F.substr(name, position + 1))
    exploded = df.select(name, F.explode(positions).alias("position"))
    return exploded.withColumn("remainder", remainder)

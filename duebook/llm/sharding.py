"""Balance shards by byte size using a fixed number of virtual slots.

Each record hashes to a stable slot, one of thousands, and a small versioned map assigns slots to
shards. Rebalancing, including changing the shard count, updates that map, so only records in
reassigned slots move. Identical texts share a slot and therefore a shard, unless they make the slot
too large for any shard: the map then lists it in ``scattered`` and its records are rehashed by id.
"""

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.corpus import document_key
from duebook.llm.scratch import materialize_result
from duebook.operators.ordering import with_running_total
from duebook.sources.storage import SharedPath

DEFAULT_NUM_SLOTS = 4096
_NUM_SALT_BUCKETS = 64


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards."""

    version: int
    shards: int
    shard_of_slot: list[int]
    scattered: list[int]

    @classmethod
    def even(cls, num_shards: int, slots: int = DEFAULT_NUM_SLOTS) -> "SlotMap":
        """Create the initial round-robin map, used before slot sizes are known."""
        return cls(0, num_shards, [slot % num_shards for slot in range(slots)], [])

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load a saved version (the latest by default), or return None if the folder has no map."""
        path = SharedPath(spark, folder)
        file_names = path.names() if version is None else [_file_name(version)]
        return (
            cls(**json.loads((path / file_names[-1]).first_line()))
            if file_names
            else None
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to ``folder``, failing if another job has already written it."""
        (SharedPath(spark, folder) / _file_name(self.version)).create(
            json.dumps(asdict(self))
        )

    def virtual_slot(self, key: Column) -> Column:
        """Return the virtual slot for a document key."""
        slots = len(self.shard_of_slot)
        slot_by_text = F.pmod(key["text_hash"], slots)
        slot_by_id = F.pmod(F.xxhash64(key), slots)
        return (
            F.when(slot_by_text.isin(self.scattered), slot_by_id)
            .otherwise(slot_by_text)
            .cast("int")
        )

    def shard(self, virtual_slot: Column) -> Column:
        """Return the shard that a virtual slot is assigned to."""
        return F.from_json(F.lit(json.dumps(self.shard_of_slot)), "array<int>")[
            virtual_slot
        ]


def record_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``text_crc32`` and ``size`` (UTF-8 bytes plus a separator)."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = docs.select(
        document_key().alias("key"),
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    return materialize_result(records, "record-sizes")


def rebalance(
    records: DataFrame, previous_map: SlotMap, num_shards: int, tolerance: float = 0.001
) -> SlotMap:
    """Return the next map version, balanced across ``num_shards`` shards with few slot moves.

    Rebalancing stops when no shard exceeds the smallest by more than ``tolerance`` times the mean
    shard size, or when moving whole slots cannot improve the balance.
    """
    if not 0 < num_shards <= len(previous_map.shard_of_slot):
        raise ValueError(
            f"cannot deal {len(previous_map.shard_of_slot)} slots to {num_shards} shards"
        )
    new_map = replace(previous_map, version=previous_map.version + 1, shards=num_shards)
    slot_sizes = _slot_bytes(records, new_map)
    target_size = slot_sizes.sum() / num_shards
    if oversized_slots := set(np.flatnonzero(slot_sizes > target_size).tolist()) - set(
        new_map.scattered
    ):
        new_map = replace(
            new_map, scattered=sorted(oversized_slots.union(new_map.scattered))
        )
        slot_sizes = _slot_bytes(records, new_map)
    assignments = _rebalance_slots(
        np.array(previous_map.shard_of_slot),
        slot_sizes,
        num_shards,
        tolerance * target_size,
    )
    return replace(new_map, shard_of_slot=assignments.tolist())


def assign_shards(
    docs: DataFrame, map_folder: str, num_shards: int, slots: int = DEFAULT_NUM_SLOTS
) -> DataFrame:
    """Rebalance the latest map in ``map_folder``, save the new version and assign rows to shards.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, the ``position`` in the shard (gapless
    from 0), ``virtual_slot`` and ``map_version``. Rows with the same id and text are
    indistinguishable, so they share a shard but get distinct positions. ``slots`` only applies
    when creating a new map.
    """
    spark = docs.sparkSession
    records = record_sizes(docs)
    previous_map = SlotMap.load(spark, map_folder) or SlotMap.even(num_shards, slots)
    slot_map = rebalance(records, previous_map, num_shards)
    slot_map.save(spark, map_folder)
    assigned = records.withColumn("virtual_slot", slot_map.virtual_slot(F.col("key")))
    assigned = assigned.withColumn("shard", slot_map.shard(F.col("virtual_slot")))
    salted_slot = F.col("virtual_slot") * _NUM_SALT_BUCKETS + F.pmod(
        F.xxhash64("key"), _NUM_SALT_BUCKETS
    )
    numbered = with_running_total(
        assigned, ["shard"], salted_slot, F.struct("key", "row"), F.lit(1), "reached"
    )
    return numbered.select(
        "key.doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("reached") - 1).alias("position"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write every row, as the struct ``document``, to a new ``folder`` partitioned by ``shard``."""
    with_slots = docs.select(
        slot_map.virtual_slot(document_key()).alias("virtual_slot"),
        F.struct("*").alias("document"),
    )
    assigned = with_slots.withColumn("shard", slot_map.shard(F.col("virtual_slot")))
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def _file_name(version: int) -> str:
    return f"{version:08d}.json"


def _slot_bytes(records: DataFrame, slot_map: SlotMap) -> np.ndarray:
    slot_sizes = np.zeros(len(slot_map.shard_of_slot), np.int64)
    for slot, size in (
        records.groupBy(slot_map.virtual_slot(F.col("key"))).sum("size").collect()
    ):
        slot_sizes[slot] = size
    return slot_sizes


def _rebalance_slots(
    assignments: np.ndarray,
    slot_sizes: np.ndarray,
    num_shards: int,
    tolerance_bytes: float,
) -> np.ndarray:
    """Greedily move slots to the smallest shard, picking the largest variance reduction first."""
    assignments = np.where(
        assignments < num_shards, assignments, np.arange(len(assignments)) % num_shards
    )
    while True:
        shard_sizes = np.bincount(assignments, slot_sizes, num_shards)
        gaps = shard_sizes[assignments] - shard_sizes.min()
        gains = slot_sizes * (gaps - slot_sizes)
        if gaps.max() <= tolerance_bytes or gains.max() <= 0:
            return assignments
        assignments[gains.argmax()] = shard_sizes.argmin()

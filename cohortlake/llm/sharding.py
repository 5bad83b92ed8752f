"""Balance shards by byte size using a versioned map from fixed virtual slots to shards.

Documents are hashed by text into a few thousand virtual slots, so identical texts share a shard.
When the corpus or shard count changes, rebalancing updates the latest map incrementally: only
documents in reassigned slots move to another shard.
"""

import json
import re
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, get, lit, pmod, when, xxhash64

from cohortlake.functions.json_text import typed_literal
from cohortlake.llm.support.corpus import Corpus
from cohortlake.operators.relational.ordering import with_row_number
from cohortlake.sources import files, scratch

VIRTUAL_SLOTS = 4096

# Rebalancing stops once the largest and smallest shards differ by at most this fraction of the mean.
_BALANCE_TOLERANCE = 0.002


@dataclass(frozen=True)
class SlotMap:
    """One version of the mapping from virtual slots to shards.

    ``split_keys`` lists the hot keys: hashes of texts whose duplicates alone exceed the target
    shard size. Their documents are distributed across slots by id. There are always fewer hot keys
    than shards.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    bytes_of_slot: list[int]
    split_keys: list[int]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> Self | None:
        """Load a saved version. Defaults to the latest, or ``None`` if the folder has no map."""
        if version is None:
            matches = (
                re.fullmatch(r"v(\d+)\.json", name)
                for name in files.list_names(spark, folder)
            )
            version = max((int(match[1]) for match in matches if match), default=None)
        if version is None:
            return None
        return cls(
            **json.loads(files.read_text(spark, f"{folder}/v{version:06d}.json"))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version. Existing versions are never overwritten."""
        files.create_text_file(
            spark, f"{folder}/v{self.version:06d}.json", json.dumps(asdict(self))
        )


def assign_shards(
    docs: DataFrame, num_shards: int, map_folder: str, num_slots: int = VIRTUAL_SLOTS
) -> DataFrame:
    """Save the next slot map version in ``map_folder`` and use it to assign documents to shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``virtual_slot``,
    ``shard``, ``position`` (consecutive from 0 in each shard, with ties broken by id) and
    ``map_version``. ``num_slots`` is fixed by the first version and ignored afterwards.

    Null and empty texts have size 1, and long texts are never split. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. Empty input still saves a
    map but returns no rows.
    """
    spark = docs.sparkSession
    previous_map = SlotMap.load(spark, map_folder)
    num_slots = len(previous_map.shard_of_slot) if previous_map else num_slots
    if not 0 < num_shards <= num_slots:
        raise ValueError(f"shards must be between 1 and {num_slots}")
    doc_sizes = scratch.materialize(
        Corpus(docs).rows.selectExpr(
            "doc_id",
            "octet_length(text) + 1L AS size",
            "crc32(binary(text)) AS text_crc32",
            "xxhash64(text) AS key",
        )
    )
    slot_sizes, split_keys = _compute_slot_sizes(doc_sizes, num_shards, num_slots)
    assignments = rebalance_slots(
        slot_sizes, num_shards, previous_map.shard_of_slot if previous_map else None
    )
    version = previous_map.version + 1 if previous_map else 1
    SlotMap(version, num_shards, assignments, slot_sizes.tolist(), split_keys).save(
        spark, map_folder
    )
    sharded_docs = doc_sizes.withColumn(
        "virtual_slot", _virtual_slot(num_slots, split_keys)
    ).withColumn(
        "shard", get(typed_literal(assignments, "array<int>"), col("virtual_slot"))
    )
    order_by = [asc("virtual_slot"), asc("doc_id")]
    return with_row_number(
        sharded_docs.drop("key"), ["shard"], order_by, "number"
    ).select(
        *("doc_id", "size", "text_crc32", "virtual_slot", "shard"),
        (col("number") - 1).cast("long").alias("position"),
        lit(version).alias("map_version"),
    )


def write_shards(docs: DataFrame, placement: DataFrame, folder: str) -> None:
    """Write texts to new ``shard=N`` partitions in position order; a shard may span many tasks."""
    sharded_docs = Corpus(docs).rows.join(
        placement.select("doc_id", "shard", "position"), "doc_id"
    )
    sorted_docs = sharded_docs.repartitionByRange(
        "shard", "position"
    ).sortWithinPartitions("shard", "position")
    sorted_docs.write.partitionBy("shard").parquet(folder)


def rebalance_slots(
    slot_sizes: np.ndarray,
    num_shards: int,
    previous_assignments: list[int] | None = None,
) -> list[int]:
    """Assign each slot a shard, changing ``previous_assignments`` only as needed for balance.

    Unassigned slots go to the least-loaded shard, largest slot first. Slots then move from larger
    shards to the least-loaded one for as long as that reduces the imbalance.
    """
    assignments = (
        np.array(previous_assignments)
        if previous_assignments
        else np.full(len(slot_sizes), num_shards)
    )
    empty_slots = np.flatnonzero((assignments >= num_shards) & (slot_sizes == 0))
    assignments[empty_slots] = np.arange(len(empty_slots)) % num_shards
    loads = np.bincount(assignments, slot_sizes, num_shards)[:num_shards]
    unassigned_slots = np.flatnonzero(assignments >= num_shards)
    for slot in unassigned_slots[
        np.argsort(-slot_sizes[unassigned_slots], kind="stable")
    ]:
        assignments[slot] = loads.argmin()
        loads[assignments[slot]] += slot_sizes[slot]
    while np.ptp(loads) > _BALANCE_TOLERANCE * loads.mean():
        least_loaded = loads.argmin()
        gains = slot_sizes * (loads[assignments] - loads[least_loaded] - slot_sizes)
        slot = gains.argmax()
        if gains[slot] <= 0:
            break
        loads[assignments[slot]] -= slot_sizes[slot]
        loads[least_loaded] += slot_sizes[slot]
        assignments[slot] = least_loaded
    return assignments.tolist()


def _virtual_slot(num_slots: int, split_keys: list[int]) -> Column:
    key = when(col("key").isin(split_keys), xxhash64("doc_id")).otherwise(col("key"))
    return pmod(key, lit(num_slots)).cast("int")


def _compute_slot_sizes(
    doc_sizes: DataFrame, num_shards: int, num_slots: int
) -> tuple[np.ndarray, list[int]]:
    """Return each slot's size in bytes and the hot keys that had to be split to fit a shard."""

    def sum_bytes_by_slot(split_keys: list[int]) -> np.ndarray:
        slot_sizes = np.zeros(num_slots, np.int64)
        for slot, size in (
            doc_sizes.groupBy(_virtual_slot(num_slots, split_keys))
            .sum("size")
            .collect()
        ):
            slot_sizes[slot] = size
        return slot_sizes

    slot_sizes = sum_bytes_by_slot([])
    target_shard_size = int(slot_sizes.sum()) // num_shards
    if slot_sizes.max() <= target_shard_size:
        return slot_sizes, []
    hot_keys = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > target_shard_size)
    )
    split_keys = sorted(row.key for row in hot_keys.collect())
    return sum_bytes_by_slot(split_keys), split_keys

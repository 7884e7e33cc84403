"""Size-balanced sharding using a fixed number of virtual slots.

Records are hashed to slots, and a small slot map assigns each slot to a shard. Rebalancing writes a new version of
the map, so only records in reassigned slots move.
"""

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from shiftledger.llm.frames import null_to_empty
from shiftledger.operators.sizing import get_shuffle_partitions
from shiftledger.sources.filesystem import glob_names, publish_text, read_text

# Bytes per record for the id, in addition to the text.
_RECORD_OVERHEAD = 8


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slots to shards.

    Records are hashed by group key, which colocates each group in one shard. `scattered` lists skewed slots that
    exceeded the mean shard size; their records are instead rehashed by id across all slots.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    scattered: list[int]

    def slot(self, group_key: Column, record_id: Column) -> Column:
        group_slot, id_slot = (
            pmod(xxhash64(key), lit(len(self.shard_of_slot)))
            for key in (group_key, record_id)
        )
        return (
            when(group_slot.isin(self.scattered), id_slot)
            .otherwise(group_slot)
            .cast("int")
        )

    def shard(self, group_key: Column, record_id: Column) -> Column:
        return from_json(lit(json.dumps(self.shard_of_slot)), "array<int>")[
            self.slot(group_key, record_id)
        ]


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version (the latest by default), or return None if it does not exist."""
    names = glob_names(
        spark,
        f"{folder}/{'[0-9]*.json' if version is None else _version_file_name(version)}",
        last=1,
    )
    return (
        SlotMap(**json.loads(read_text(spark, f"{folder}/{names[0]}")))
        if names
        else None
    )


def compute_document_sizes(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return the columns needed for sharding: `doc_id`, `size` in bytes, and a `group` key shared by identical texts.

    Null text is treated as empty, and `size` is the text length plus 8 bytes. Only `extra_columns` are appended.
    """
    return docs.select(
        col("doc_id").cast("long"),
        (
            octet_length(null_to_empty(col("text"))).cast("long") + _RECORD_OVERHEAD
        ).alias("size"),
        _text_group_key().alias("group"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def rebalance(
    records: DataFrame,
    folder: str,
    num_shards: int,
    num_slots: int = 8192,
    tolerance: float = 0.002,
) -> SlotMap:
    """Rebalance the slot map in `folder` across `num_shards` by record size, and publish it as the next version.

    `records` comes from `compute_document_sizes`, and `num_slots` only applies to the first version. Slots move only
    as needed to bring shard sizes within `tolerance` of each other, relative to their mean. Ties go to the lowest slot
    and shard. With no records, slots are assigned round-robin. If two calls publish the same version, the second fails.
    """
    spark = records.sparkSession
    current = load_slot_map(spark, folder) or SlotMap(0, 0, [-1] * num_slots, [])
    if not 0 < num_shards <= len(current.shard_of_slot):
        raise ValueError(
            "there must be at least one shard, and no more shards than slots"
        )
    sizes = _compute_slot_sizes(records, current)
    if skewed_slots := set(
        np.flatnonzero(sizes * num_shards > sizes.sum()).tolist()
    ) - set(current.scattered):
        current = replace(
            current, scattered=sorted({*current.scattered, *skewed_slots})
        )
        sizes = _compute_slot_sizes(records, current)

    assignments = _assign_slots(
        np.array(current.shard_of_slot), sizes, num_shards, tolerance
    )
    updated = replace(
        current,
        version=current.version + 1,
        shards=num_shards,
        shard_of_slot=assignments.tolist(),
    )
    publish_text(
        spark,
        f"{folder}/{_version_file_name(updated.version)}",
        json.dumps(asdict(updated)),
    )
    return updated


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add `virtual_slot`, `shard` and a contiguous, zero-based `position` within the shard to each record.

    `records` comes from `compute_document_sizes`. Every row gets a unique position, including duplicates and rows with
    null ids; rows with the same group and id share a shard. Records are never split, regardless of size. The input is
    read twice, so stage it if it is expensive to compute.
    """
    key_columns = col("group"), col("doc_id")
    # Split each shard into buckets (`lane`) to number its rows in parallel, about four buckets per shuffle partition.
    num_buckets = 4 * get_shuffle_partitions(records) // slot_map.shards + 1
    assigned_df = records.withColumns(
        {
            "virtual_slot": slot_map.slot(*key_columns),
            "shard": slot_map.shard(*key_columns),
            "lane": pmod(F.hash(*key_columns), lit(num_buckets)),
        }
    )
    bucket_counts_df = assigned_df.groupBy("shard", "lane").agg(count("*").alias("n"))
    bucket_offset = F.sum("n").over(Window.partitionBy("shard").orderBy("lane")) - col(
        "n"
    )
    bucket_offsets_df = bucket_counts_df.select(
        "shard", "lane", bucket_offset.alias("before_lane")
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy("shard", "lane").orderBy("doc_id", "group")
        )
        - 1
    )
    return (
        assigned_df.join(broadcast(bucket_offsets_df), ["shard", "lane"])
        .withColumn("position", col("before_lane") + index_in_bucket)
        .select(*records.columns, "virtual_slot", "shard", "position")
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write documents with all their columns to a new folder at `path`, partitioned as `shard=<n>`.

    Any existing `shard` column is replaced. Multiple tasks may write to one shard. Empty input creates no partitions.
    """
    sharded_df = docs.withColumn(
        "shard", slot_map.shard(_text_group_key(), col("doc_id").cast("long"))
    )
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _text_group_key() -> Column:
    return xxhash64(null_to_empty(col("text")))


def _version_file_name(version: int) -> str:
    return f"{version:08}.json"


def _compute_slot_sizes(records: DataFrame, slot_map: SlotMap) -> np.ndarray:
    sizes = np.zeros(len(slot_map.shard_of_slot), np.int64)
    by_slot = records.groupBy(slot_map.slot(col("group"), col("doc_id")).alias("slot"))
    for slot, size in by_slot.sum("size").collect():
        sizes[slot] = size
    return sizes


def _assign_slots(
    shard_of_slot: np.ndarray, sizes: np.ndarray, num_shards: int, tolerance: float
) -> np.ndarray:
    """Greedily place unassigned slots, largest first, on the least loaded shard, then balance the loads."""
    is_assigned = (shard_of_slot >= 0) & (shard_of_slot < num_shards)
    loads = np.bincount(
        shard_of_slot[is_assigned], sizes[is_assigned], num_shards
    ).astype(np.int64)
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -sizes[slot]):
        shard_of_slot[slot] = loads.argmin() if sizes[slot] else slot % num_shards
        loads[shard_of_slot[slot]] += sizes[slot]

    while np.ptp(loads) > tolerance * loads.mean():
        least_loaded = loads.argmin()
        # Half the reduction in the sum of squared loads from moving each slot to the least loaded shard.
        gains = sizes * (loads[shard_of_slot] - loads[least_loaded] - sizes).astype(
            float
        )
        gains[loads[shard_of_slot] <= loads.mean()] = 0
        slot = gains.argmax()
        if gains[slot] <= 0:
            break
        loads[shard_of_slot[slot]] -= sizes[slot]
        loads[least_loaded] += sizes[slot]
        shard_of_slot[slot] = least_loaded
    return shard_of_slot

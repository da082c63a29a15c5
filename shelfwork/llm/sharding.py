"""Assign documents to size-balanced shards using a fixed set of virtual slots.

A document's slot is derived from the hash of its text. A small, versioned map assigns each slot to a shard.
Rebalancing updates that map, so only the documents in reassigned slots have to move. If duplicates of one text keep
their shard overloaded, the map also records that text as a hot key, and its duplicates are assigned to slots by id.
"""

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    from_json,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfwork.llm.tasks import text_bytes
from shelfwork.operators.numbering import number_rows
from shelfwork.operators.scratch import materialize
from shelfwork.sources import filesystem

N_SLOTS = 8192

# Per-record overhead in addition to the text: a length prefix.
FRAME_OVERHEAD_BYTES = 8

# A fraction of the mean shard size. A shard is overloaded if it exceeds the mean by this much, and a text is hot if
# its duplicates add up to this much.
IMBALANCE_TOLERANCE = 0.02


@dataclass(frozen=True)
class ShardMap:
    """Maps each slot to ``shards[slot]``. Documents whose text hash is in ``spread_texts`` are distributed by id."""

    version: int
    shards: list[int]
    spread_texts: list[int]

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> "ShardMap | None":
        """Load ``version`` (the latest by default) from ``map_dir``. Return None if no map exists yet."""
        names = [
            name
            for name in filesystem.list_names(spark.sparkContext, map_dir)
            if name.endswith(".json")
        ]
        if not names:
            return None
        name = names[-1] if version is None else _file_name(version)
        return cls(
            **json.loads(filesystem.read_text(spark.sparkContext, f"{map_dir}/{name}"))
        )

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Save this version atomically. Raises ``FileExistsError`` if another job saved it first."""
        content = json.dumps(asdict(self)).encode()
        filesystem.create_file(
            spark.sparkContext, f"{map_dir}/{_file_name(self.version)}", content
        )

    def slot_of(self, doc_id: Column, text_hash: Column) -> Column:
        """Return a document's virtual slot."""
        slot_hash = when(text_hash.isin(self.spread_texts), xxhash64(doc_id)).otherwise(
            text_hash
        )
        return pmod(slot_hash, lit(len(self.shards))).cast("int")

    def shard_of(self, slot: Column) -> Column:
        """Return the shard that a virtual slot is assigned to."""
        return from_json(lit(json.dumps(self.shards)), "array<int>")[slot]


def assign_shards(
    docs: DataFrame, map_dir: str, n_shards: int, n_slots: int = N_SLOTS
) -> DataFrame:
    """Balance ``docs`` (doc_id, text) across ``n_shards``, save the next version of the map and return the manifest.

    The manifest has each document's ``size`` in bytes, ``text_crc32``, ``virtual_slot``, ``shard``, zero-based
    ``position`` in the shard, and ``map_version``. The first version fixes ``n_slots``. Identical texts share a slot
    and therefore a shard, except for the hottest text of a shard that is still overloaded after rebalancing. Its
    duplicates are distributed by id while it stays hot, so a map lists at most ``n_shards / IMBALANCE_TOLERANCE``
    texts.

    A null text is treated as empty. Every row gets its own position, including duplicates and rows with null ids; ties
    are broken by id and content. Texts are never split. Empty input gives an empty manifest and a valid map, and other
    columns are ignored regardless of name.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    text = text_bytes()
    records = materialize(
        docs.select(
            "doc_id",
            (length(text).cast("long") + FRAME_OVERHEAD_BYTES).alias("size"),
            crc32(text).alias("text_crc32"),
            xxhash64(text).alias("text_hash"),
        )
    )
    shard_map = _build_next_shard_map(
        records, ShardMap.load(docs.sparkSession, map_dir), n_shards, n_slots
    )
    shard_map.save(docs.sparkSession, map_dir)
    assigned = records.withColumn(
        "virtual_slot", shard_map.slot_of(col("doc_id"), col("text_hash"))
    )
    assigned = assigned.withColumn("shard", shard_map.shard_of(col("virtual_slot")))
    return number_rows(
        assigned, ["shard"], ["virtual_slot", "doc_id", "text_hash"]
    ).selectExpr(
        *assigned.drop("text_hash").columns,
        "place - 1 AS position",
        f"{shard_map.version} AS map_version",
    )


def write_shards(
    docs: DataFrame, shard_map: ShardMap, path: str, since: ShardMap | None = None
) -> None:
    """Write ``docs`` as ``document`` structs to a new Parquet dataset partitioned by shard (``path/shard=N``).

    If ``since`` is given, write only the rows whose shard has changed since that version. Rows are written unchanged,
    including nulls, duplicates, texts of any length and columns of any name. Empty input gives a directory with no
    partitions.
    """
    doc_key = col("doc_id"), xxhash64(text_bytes())
    slot = shard_map.slot_of(*doc_key)
    if since is not None:
        docs = docs.filter(
            since.shard_of(since.slot_of(*doc_key)) != shard_map.shard_of(slot)
        )
    assigned = docs.select(shard_map.shard_of(slot), slot, struct("*")).toDF(
        "shard", "virtual_slot", "document"
    )
    ordered = assigned.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "virtual_slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def rebalance_slots(
    shards: list[int], slot_bytes: np.ndarray, n_shards: int
) -> list[int]:
    """Return a rebalanced slot-to-shard list, moving a slot only if that reduces the imbalance between two shards."""
    shards = np.array(shards)
    loads = np.bincount(shards, slot_bytes, n_shards)[:n_shards]
    for slot in sorted(
        np.flatnonzero(shards >= n_shards), key=lambda slot: -slot_bytes[slot]
    ):
        shards[slot] = loads.argmin() if slot_bytes[slot] else slot % n_shards
        loads[shards[slot]] += slot_bytes[slot]
    while True:
        least_loaded = loads.argmin()
        # Half the reduction in the sum of squared loads that each move would achieve.
        gains = slot_bytes * (loads[shards] - loads[least_loaded] - slot_bytes)
        slot = gains.argmax()
        if gains[slot] <= 0:
            return shards.tolist()
        loads[shards[slot]] -= slot_bytes[slot]
        loads[least_loaded] += slot_bytes[slot]
        shards[slot] = least_loaded


def _build_next_shard_map(
    records: DataFrame, latest: ShardMap | None, n_shards: int, n_slots: int
) -> ShardMap:
    latest = latest or ShardMap(0, [slot % n_shards for slot in range(n_slots)], [])
    mean_load = (records.agg(F.sum("size")).first()[0] or 0) / n_shards
    hot_keys = _find_hot_text_hashes(records, IMBALANCE_TOLERANCE * mean_load)
    spread_keys = set(latest.spread_texts).intersection(hot_keys)
    while True:
        next_map = replace(
            latest, version=latest.version + 1, spread_texts=sorted(spread_keys)
        )
        slot_bytes = _bytes_per_slot(records, next_map)
        shards = rebalance_slots(latest.shards, slot_bytes, n_shards)
        is_overloaded = (
            np.bincount(shards, slot_bytes) > (1 + IMBALANCE_TOLERANCE) * mean_load
        )
        hottest_by_shard = {
            shards[key % len(shards)]: key for key in hot_keys if key not in spread_keys
        }
        skewed_keys = {
            key for shard, key in hottest_by_shard.items() if is_overloaded[shard]
        }
        if not skewed_keys:
            return replace(next_map, shards=shards)
        spread_keys |= skewed_keys


def _find_hot_text_hashes(records: DataFrame, threshold_bytes: float) -> list[int]:
    """Return the hashes of texts with multiple ids and a total size above ``threshold_bytes``, smallest first."""
    text_stats = records.groupBy("text_hash").agg(
        F.sum("size").alias("size"),
        expr("min(xxhash64(doc_id)) < max(xxhash64(doc_id)) AS can_spread"),
    )
    hot_texts = text_stats.filter(
        col("can_spread") & (col("size") > threshold_bytes)
    ).select("size", "text_hash")
    return [text_hash for _, text_hash in sorted(hot_texts.collect())]


def _bytes_per_slot(records: DataFrame, shard_map: ShardMap) -> np.ndarray:
    totals = np.zeros(len(shard_map.shards))
    for slot, size in (
        records.groupBy(shard_map.slot_of(col("doc_id"), col("text_hash")))
        .sum("size")
        .collect()
    ):
        totals[slot] = size
    return totals


def _file_name(version: int) -> str:
    return f"{version:08d}.json"

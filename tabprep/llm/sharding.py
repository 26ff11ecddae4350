"""Deal records out to shards of nearly equal bytes through fixed virtual slots.

A record's id and text are hashed into one of a few thousand slots, for good. Which shard
holds a slot is written in a small map that is stored with a version. When the
bytes per slot have changed, or the number of shards has, the map is edited:
some slots move, and all other records stay where they are.

Defined results: a null text has no bytes; a null id is hashed like a value;
rows that repeat an id share a slot, and so a shard, if their texts are equal too; an
empty table gives none.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.sources.storage import checkpoint_table, new_output_path

SLOTS = 4096
# Each slot's rows are numbered in so many separate cells, which keeps the sorts small.
CELLS = 16
# Bytes that a record takes besides its text.
RECORD_BYTES = 16


def slot_of(*record: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*record), F.lit(slots)).cast("int")


def rebalanced(shard_of: np.ndarray, slot_bytes: np.ndarray, shards: int) -> np.ndarray:
    """An edited map: slots move, or change places, between the fullest shard and another one.

    Each step takes the move that brings the two shards closest to each other,
    and the edits end when none helps the fullest shard. All arrays have one
    value for each slot or shard, so their size doesn't depend on the records.
    """
    shard_of = np.where(shard_of < shards, shard_of, -1)
    load = np.bincount(shard_of[shard_of >= 0], slot_bytes[shard_of >= 0], minlength=shards)
    for slot in sorted(np.flatnonzero(shard_of < 0), key=lambda s: (-slot_bytes[s], s)):
        shard_of[slot] = np.argmin(load)
        load[shard_of[slot]] += slot_bytes[slot]
    while True:
        full = int(np.argmax(load))
        mine = np.flatnonzero(shard_of == full)
        for other in np.argsort(load, kind="stable"):
            gap = load[full] - load[other]
            if other == full or gap <= 1 or not len(mine):
                return shard_of
            # Index 0 stands for no slot in return.
            theirs = np.flatnonzero(shard_of == other)
            gain = slot_bytes[mine][:, None] - np.concatenate([[0.0], slot_bytes[theirs]])[None, :]
            off = np.abs(gap - 2 * gain)
            i, j = np.unravel_index(np.argmin(off), off.shape)
            if off[i, j] < gap - 1:
                shard_of[mine[i]] = other
                if j:
                    shard_of[theirs[j - 1]] = full
                load[full] -= gain[i, j]
                load[other] += gain[i, j]
                break


def store_map(spark: SparkSession, path: str, version: int, shard_of: np.ndarray) -> None:
    """Add a version of the map to the table at ``path``: version, slot, shard."""
    rows = [(version, slot, int(shard)) for slot, shard in enumerate(shard_of)]
    spark.createDataFrame(rows, "version int, slot int, shard int").coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, np.ndarray]:
    """A version of the map, the newest by default."""
    maps = spark.read.parquet(path)
    version = maps.agg(F.max("version")).first()[0] if version is None else version
    rows = maps.where(F.col("version") == version).orderBy("slot").select("shard").collect()
    return version, np.array([r[0] for r in rows])


def slot_loads(records: DataFrame, slots: int = SLOTS) -> np.ndarray:
    """Bytes in each slot, from records with the columns virtual_slot and size."""
    load = np.zeros(slots)
    for slot, size in records.groupBy("virtual_slot").agg(F.sum("size")).collect():
        load[slot] = size
    return load


def shard_records(
    docs: DataFrame,
    shards: int = 40,
    map_path: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each record's virtual slot, shard and place in its shard, gapless from 0.

    With the path of a stored map, its newest version is edited, and stored anew
    if that changes it; without one, a first map is stored in a new folder.
    The columns are doc_id, size (bytes), text_crc32, virtual_slot, shard, place.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    checksum = F.crc32(body.cast("binary"))
    records = checkpoint_table(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(body) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
            checksum.alias("text_crc32"),
            # Many rows may share an id, or have none.
            slot_of(F.col(doc_id), checksum).alias("virtual_slot"),
            F.pmod(F.xxhash64(F.lit("cell"), F.col(doc_id), checksum), F.lit(CELLS)).cast("int").alias("cell"),
        ),
        "sharded-records",
    )
    if map_path is None:
        map_path = new_output_path(spark, "shard-map")
        store_map(spark, map_path, 0, np.arange(SLOTS) % shards)
    version, before = load_map(spark, map_path)
    after = rebalanced(before, slot_loads(records), shards)
    if (after != before).any():
        store_map(spark, map_path, version + 1, after)
        version += 1
    placed = spark.read.parquet(map_path).where(F.col("version") == version)
    placed = placed.select(F.col("slot").alias("virtual_slot"), "shard")

    # At most SLOTS * CELLS rows, whatever the table's size.
    cells = records.groupBy("virtual_slot", "cell").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot", "cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.join(F.broadcast(placed), "virtual_slot").select(
        "virtual_slot", "cell", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("virtual_slot", "cell").orderBy("doc_id", "size", "text_crc32")
    numbered = records.withColumn("nth", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(starts), ["virtual_slot", "cell"]).select(
        "doc_id",
        "size",
        "text_crc32",
        "virtual_slot",
        "shard",
        (F.col("start") + F.col("nth")).cast("long").alias("place"),
    )

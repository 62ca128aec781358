"""Shards of near equal bytes through fixed virtual slots and a versioned slot-to-shard map.

Records are hashed into thousands of slots that never change.  Only the map from slots to shards
does: it is built from the bytes in every slot and edited, slot by slot, when shards are added or
have grown apart, so a rebalance moves few records and its effect is known beforehand.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Virtual slots; the only thing about a data set that reaches the driver is one number per slot.
SLOTS = 8192
#: Bytes a record takes besides its text.
OVERHEAD = 16


@dataclass(frozen=True)
class SlotMap:
    """Which shard every slot belongs to, in one version."""

    version: int
    shards: tuple[int, ...]

    def rebalanced(self, sizes: list[int], shards: int, slack: float = 0.01) -> SlotMap:
        """The next version, for ``shards`` shards: moves slots from shards above the mean to those below.

        A slot moves only if its shard is more than ``slack`` above the mean, or is gone, and only
        if the move evens the two shards out; the largest slots that fit go first.
        """
        held: list[list[int]] = [[] for _ in range(shards)]
        loose = []
        for slot, shard in enumerate(self.shards):
            (held[shard] if shard < shards else loose).append(slot)
        total = [sum(sizes[s] for s in own) for own in held]
        goal = sum(sizes) / max(1, shards)
        for shard, own in enumerate(held):
            for slot in sorted(own, key=lambda s: (-sizes[s], s)):
                if total[shard] <= goal * (1 + slack):
                    break
                if 0 < sizes[slot] <= 2 * (total[shard] - goal):
                    total[shard] -= sizes[slot]
                    loose.append(slot)
        out = list(self.shards)
        light = [(t, s) for s, t in enumerate(total)]
        heapq.heapify(light)
        for slot in sorted(loose, key=lambda s: (-sizes[s], s)):
            size, shard = heapq.heappop(light)
            out[slot] = shard
            heapq.heappush(light, (size + sizes[slot], shard))
        return SlotMap(self.version + 1, tuple(out))


def balanced(sizes: list[int], shards: int) -> SlotMap:
    """A first map: the largest slots first, each to the lightest shard."""
    return SlotMap(-1, (shards,) * len(sizes)).rebalanced(sizes, shards)


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text, none if it is null, and the record's overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def slot_of(key: str | Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a key; a null key has one too."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_table(rows: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and records per slot, from rows with ``virtual_slot`` and ``size``."""
    sizes, counts = [0] * slots, [0] * slots
    for slot, size, n in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect():
        sizes[slot], counts[slot] = size, n
    return sizes, counts


def assigned(rows: DataFrame, slot_map: SlotMap, counts: list[int]) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the record's place in its shard, from 0 without gaps.

    Places follow the virtual slots of a shard, then ``doc_id``; records are only ordered within a
    virtual slot, so no task holds a shard.
    """
    filled, offsets = {}, []
    for slot, shard in enumerate(slot_map.shards):
        offsets.append((slot, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + counts[slot]
    places = rows.sparkSession.createDataFrame(offsets, "virtual_slot int, shard int, _offset long")
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "size")
    return (rows.join(F.broadcast(places), "virtual_slot")
            .withColumn("slot", F.col("_offset") + F.row_number().over(order) - 1).drop("_offset"))


def save_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Adds a version to a map table; earlier versions stay readable."""
    rows = [(slot_map.version, i, s) for i, s in enumerate(slot_map.shards)]
    spark.createDataFrame(rows, "version int, slot int, shard int").coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """A version of a map table, by default the latest."""
    rows = spark.read.parquet(path)
    if version is None:
        version = rows.agg(F.max("version")).first()[0]
    found = rows.where(F.col("version") == version).select("slot", "shard").distinct().collect()
    return SlotMap(version, tuple(s for _, s in sorted(found)))


def latest_map(spark: SparkSession, path: str) -> SlotMap | None:
    """The latest version of a map table, or none if there is no table yet."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return load_map(spark, path)


def shard_documents(docs: DataFrame, shards: int = 40, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, virtual_slot, shard, slot``.

    Null texts count as empty.  Repeated rows are records of their own; records with a null id share
    a virtual slot.  Other columns are ignored; an empty table gives an empty result.

    With ``map_path``, the latest map stored there is rebalanced, so few documents change their shard,
    and the new version is added; a stored map keeps its own number of slots.
    """
    known = latest_map(docs.sparkSession, map_path) if map_path else None
    slots = len(known.shards) if known else slots
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", record_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"),
                       slot_of("doc_id", slots).alias("virtual_slot"))
    sizes, counts = slot_table(rows, slots)
    slot_map = known.rebalanced(sizes, shards) if known else balanced(sizes, shards)
    if map_path:
        save_map(docs.sparkSession, slot_map, map_path)
    return assigned(rows, slot_map, counts)

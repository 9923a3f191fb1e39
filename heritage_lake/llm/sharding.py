"""Even shards through a fixed number of virtual slots and a stored slot-to-shard map.

Records are hashed into thousands of slots once and for all. Only the bytes per slot decide
which shard a slot belongs to, and only the map changes when shards are rebalanced or added.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
# Bytes that a record takes besides its text.
RECORD_BYTES = 16


def virtual_slot(key: str | Column, slots: int = SLOTS) -> Column:
    """The slot of a record: a function of its key alone."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(sized: DataFrame, slots: int = SLOTS) -> dict[int, tuple[int, int]]:
    """Bytes and rows per slot of ``sized`` (virtual_slot, size): at most ``slots`` entries."""
    rows = sized.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    return {r["virtual_slot"]: (r["size"], r["n"]) for r in rows} | {
        s: (0, 0) for s in set(range(slots)) - {r["virtual_slot"] for r in rows}}


def edited_map(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None,
               tolerance: float = 0.01) -> dict[int, int]:
    """A slot-to-shard map with near equal bytes per shard that moves few slots of ``current``.

    Slots without a shard go to the emptiest one, largest first. Then the fullest shard
    gives slots to the emptiest one while that narrows the gap between them and the gap
    is over ``tolerance`` of the mean. Slots without bytes are shared out by number, so
    that records which fill them later spread over all shards.
    """
    placed = {s: k for s, k in (current or {}).items() if s in sizes and k < shards}
    load = [0] * shards
    for slot, shard in placed.items():
        load[shard] += sizes[slot]
    heap = [(b, k) for k, b in enumerate(load)]
    heapq.heapify(heap)
    for slot in sorted((s for s in sizes.keys() - placed.keys() if sizes[s]), key=lambda s: (-sizes[s], s)):
        used, shard = heapq.heappop(heap)
        placed[slot], load[shard] = shard, used + sizes[slot]
        heapq.heappush(heap, (load[shard], shard))
    members: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in placed.items():
        members[shard].add(slot)
    mean = sum(load) / shards
    for _ in range(len(sizes)):
        full, spare = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[spare]
        fitting = [s for s in members[full] if 0 < sizes[s] < gap]
        if gap <= tolerance * mean or not fitting:
            break
        slot = min(fitting, key=lambda s: (abs(gap / 2 - sizes[s]), s))
        members[full].remove(slot)
        members[spare].add(slot)
        placed[slot] = spare
        load[full] -= sizes[slot]
        load[spare] += sizes[slot]
    unused: list[list[int]] = [[] for _ in range(shards)]
    waiting = []
    for slot in sorted(s for s in sizes if not sizes[s]):
        (unused[placed[slot]] if slot in placed else waiting).append(slot)
    least, more = divmod(len(waiting) + sum(map(len, unused)), shards)
    for n, shard in enumerate(sorted(range(shards), key=lambda k: -len(unused[k]))):
        share = least + (n < more)
        waiting += unused[shard][share:]
        unused[shard] = unused[shard][:share]
    for slot in waiting:
        shard = min(range(shards), key=lambda k: len(unused[k]))
        unused[shard].append(slot)
        placed[slot] = shard
    return placed


def write_map(spark: SparkSession, placed: dict[int, int], path: str, version: int) -> None:
    """Stores a version of the map beside the earlier ones, which stay as they are."""
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """``virtual_slot, shard`` of one version, by default the latest."""
    maps = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    chosen = maps.agg(F.max("version")).first()[0] if version is None else version
    return maps.where(F.col("version") == chosen).select("virtual_slot", "shard")


def sized_documents(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot``; a null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"), virtual_slot("doc_id", slots).alias("virtual_slot"))


def place_documents(sized: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``sized`` with ``shard`` and ``slot``, the record's place in its shard: 0, 1, 2, ... without gaps.

    Records are numbered inside their virtual slot, in parallel, and each virtual slot
    begins where the one before it in the shard ends. Both tables of slots are small
    enough to broadcast, as their size is the fixed number of slots.
    """
    rows = sized.groupBy("virtual_slot").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.join(F.broadcast(slot_map), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    return (sized.withColumn("number", F.row_number().over(inside) - 1).join(F.broadcast(starts), "virtual_slot")
            .select(*sized.columns, "shard", (F.col("start") + F.col("number")).cast("bigint").alias("slot")))

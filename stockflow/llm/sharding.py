"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) of a ring of numbered slots.  A row
hashes to a slot and belongs to the next point clockwise.  A shard takes rows up to
its capacity; further rows continue clockwise to the next shard that has room.
With no slack the shards' row counts differ by one at most.

Only the row count of each ring slot reaches Spark's driver, where the overflow is
settled; the ring has a fixed number of slots, whatever the size of the data.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import literal_table, running_total, stored

RING_SLOTS = 4096
VIRTUAL_NODES = 64


def ring_points(shards: int, virtual_nodes: int = VIRTUAL_NODES, slots: int = RING_SLOTS) -> list[tuple[int, int]]:
    """(slot, shard) of every virtual node, in ring order; no two share a slot.

    A shard's points depend on its number and the smaller shards only, so adding a
    shard leaves the others where they are.
    """
    if shards * virtual_nodes > slots:
        raise ValueError("the ring needs a slot for every virtual node")
    taken: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            slot = zlib.crc32(f"shard {shard} node {node}".encode()) % slots
            while slot in taken:
                slot = (slot + 1) % slots
            taken[slot] = shard
    return sorted(taken.items())


def place_slots(
    counts: dict[int, int], points: list[tuple[int, int]], capacity: list[int]
) -> list[tuple[int, int, int, int, int]]:
    """Settle the overflow: (ring slot, first row, end row, shard, place in the shard)."""
    load = [0] * len(capacity)
    at = [slot for slot, _ in points]
    placed = []
    for slot in sorted(counts):
        row, point = 0, bisect_left(at, slot)
        while row < counts[slot]:
            shard = points[point % len(points)][1]
            take = min(capacity[shard] - load[shard], counts[slot] - row)
            if take > 0:
                placed.append((slot, row, row + take, shard, load[shard]))
                load[shard] += take
                row += take
            point += 1
    return placed


def shard_rows(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
    slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES, ring_slots: int = RING_SLOTS,
) -> DataFrame:
    """Give every row a shard and a gapless place in it.

    ``slack`` lets a shard hold that share more than the mean; more slack moves fewer
    rows when a shard is added.  Returns id, size (UTF-8 bytes plus one), text_crc32,
    shard, slot.  Other columns are ignored.  A null text counts as empty.  Rows with a
    null or repeated id are all placed; they share a ring slot, which splits like any
    other when its shard is full.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = stored(docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(id_col), F.lit(ring_slots)).cast("int").alias("ring_slot"),
    ), "shard-rows")
    counts = {r["ring_slot"]: r["count"] for r in rows.groupBy("ring_slot").count().collect()}
    total = sum(counts.values())
    if slack > 0:
        capacity = [math.ceil((1 + slack) * total / shards)] * shards
    else:
        capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    placed = literal_table(
        spark, place_slots(counts, ring_points(shards, virtual_nodes, ring_slots), capacity),
        "at int, first long, end long, shard int, base long",
    )
    ranked = running_total(rows, ["ring_slot"], ["id", "text_crc32", "size"], F.lit(1), "row", groups=ring_slots)
    inside = (F.col("ring_slot") == F.col("at")) & (F.col("row") >= F.col("first")) & (F.col("row") < F.col("end"))
    return ranked.join(F.broadcast(placed), inside).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard",
        (F.col("base") + F.col("row") - F.col("first")).alias("slot"),
    )

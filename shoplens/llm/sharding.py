"""Documents written as shards of nearly equal size, equal texts together.

Texts are ordered by a hash, so that every shard is a random mix, and equal texts
stand next to each other.  The order is divided into short stretches of hashes,
none of which is ever split.  Cutting it into contiguous shards whose largest is
as small as possible needs only the stretches' sizes: a binary search finds the
smallest capacity with which filling one shard after another uses no more shards
than asked for.  Within that capacity each cut is put where it leaves the shards
as even as it can.  Stretches larger than a fair share, because of a text with very
many copies, come first in the order, so that the others divide evenly after them.

The driver holds one number per stretch (`STRETCHES` a shard), whatever the size
of the corpus.  The documents are sorted by a range partitioning, so the copies of
one text may be written by several tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stretches of the hash order per shard: sizes are even to about a thousandth.
STRETCHES = 1024
# Each document counts this much beside its text.
ROW_BYTES = 8


def document_size(text: Column | str = "text") -> Column:
    """Bytes of a text in UTF-8 (null: none) and a fixed amount per document."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def smallest_capacity(until: np.ndarray, shards: int) -> int:
    """The least capacity with which `shards` contiguous shards hold all groups.

    `until` holds the running totals of the group sizes, 0 first.
    """
    total = int(until[-1])

    def fits(capacity: int) -> bool:
        filled = 0
        for _ in range(shards):
            filled = until[np.searchsorted(until, filled + capacity, side="right") - 1]
        return filled == total

    low, high = -(-total // shards), total
    while low < high:
        middle = (low + high) // 2
        if fits(middle):
            high = middle
        else:
            low = middle + 1
    return low


def cut_groups(sizes: np.ndarray, shards: int) -> list[int]:
    """The first group of each shard but shard 0; a shard may stay empty if a group is very large."""
    until = np.concatenate([[0], np.cumsum(sizes)])
    total, capacity = int(until[-1]), smallest_capacity(until, shards)
    # From where on the remaining shards can still hold the rest.
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(until, until[earliest[-1]] - capacity)))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        aim = until[at] + (total - until[at]) / (left + 1)
        cut = int(np.searchsorted(until, aim))
        if cut > at and aim - until[cut - 1] < until[cut] - aim:
            cut -= 1
        latest = int(np.searchsorted(until, until[at] + capacity, side="right")) - 1
        at = min(max(cut, earliest[left], at + 1), latest)
        cuts.append(at)
    return cuts


def shard_number(stretch: Column, sizes: np.ndarray, shards: int) -> Column:
    """The shard of a stretch, with the stretches' sizes divided evenly."""
    large = sizes * shards > sizes.sum()
    order = np.argsort(~large, kind="stable")
    home = np.searchsorted(cut_groups(sizes[order], shards), np.arange(len(sizes)), side="right")
    first = int(large.sum())
    # The others are in their own order: their shard is the number of shards that begin at or before them.
    begins = [int(order[first:][k]) for k in np.searchsorted(home[first:], np.arange(1, shards)) if k < len(order) - first]
    cuts = F.array(*[F.lit(c).cast("long") for c in begins]).cast("array<bigint>")
    shard = F.size(F.filter(cuts, lambda cut: cut <= stretch))
    for place in range(first):
        shard = F.when(stretch == int(order[place]), int(home[place])).otherwise(shard)
    return shard.cast("int")


def write_shards(docs: DataFrame, path: str, shards: int) -> DataFrame:
    """Write `docs` as folders `shard=<number>` under `path` and read them back.

    Returns shard, slot (the document's place in its shard, from 0 without gaps)
    and document, a struct of all columns of `docs`, so that their names cannot
    clash.  Documents without a text count as one group of equal texts; repeated
    rows and rows without a doc_id are kept.  An empty table gives an empty result.
    """
    stretch = F.pmod(F.xxhash64("document.text"), F.lit(shards * STRETCHES))
    rows = docs.select(F.struct("*").alias("document")).withColumn("stretch", stretch)
    sizes = np.zeros(shards * STRETCHES, np.int64)
    for number, size in rows.groupBy("stretch").agg(F.sum(document_size("document.text"))).collect():
        sizes[number] = size
    shard = shard_number(F.col("stretch"), sizes, shards)
    order = ["shard", "stretch", "text_hash", "document.doc_id"]
    placed = (
        rows.withColumns({"shard": shard, "text_hash": F.xxhash64("document.text")})
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("shard", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"), "document")
    )
    placed.write.partitionBy("shard").parquet(path)
    fields = [f for f in placed.schema.fields if f.name != "shard"]
    stored = docs.sparkSession.read.schema(
        T.StructType([*fields, T.StructField("shard", T.IntegerType())])
    ).parquet(path)
    # One row per writing task and shard.
    pieces = stored.groupBy("shard", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        "shard", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset")
    )
    return stored.join(F.broadcast(offsets), ["shard", "part"]).select(
        "shard", (F.col("row") + F.col("offset")).alias("slot"), "document"
    )

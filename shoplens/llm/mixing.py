"""Interleaving sources to target weights by proportionate-fair (Pfair) scheduling.

Each source's documents are cut into blocks of equal text size, and each block
fills one slot of the mixed order.  If all sources flowed at once, each at a
rate proportional to its weight, a block would begin at some point of the order
and end at another; it is released in the slot where it begins and due by the
slot where it ends.  Filling each slot with the released block that is due first
meets every due time, so that at no point a source is a whole block ahead of or
behind its share, however small its weight is.

A source that runs out leaves the flow, and the others share it by their
weights: every document is placed exactly once.  Only the sources' sizes are
needed for the plan, which takes some microseconds a block and is written as a
table of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.sizes import MAX_BROADCAST_ROWS, broadcast_if_small
from shoplens.operators.checkpoints import materialize
from shoplens.session import work_dir

BLOCK_CHARS = 1 << 18
FRAME_BLOCKS = 100
TEMPERATURE = 0.5
_BLOCKS_PER_SHARD = 8
_BATCH_SLOTS = 1 << 20
_PLAN = "_source string, _block long, position long"
_ROUNDING = 1e-12


def _text_size() -> Column:
    return F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("long")


def _source_blocks(sizes: DataFrame, block_chars: int) -> DataFrame:
    """Number each source's documents by blocks: adds `block`, from 0.

    A source may hold most of the corpus, so it is cut into shards by a hash of
    the document id; running sums are taken in each shard and shifted by the
    sizes of the shards before it.
    """
    shard_chars = block_chars * _BLOCKS_PER_SHARD
    shards = broadcast_if_small(
        sizes.groupBy("source").agg(F.ceil(F.sum("size") / shard_chars).alias("_shards"))
        .withColumnRenamed("source", "_source")
    )
    sharded = sizes.join(shards, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "doc_id", "size", F.pmod(F.xxhash64("doc_id"), F.col("_shards")).alias("_shard")
    )
    totals = sharded.groupBy("source", "_shard").agg(F.sum("size").alias("_total"))
    before = Window.partitionBy("source").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("source").alias("_source"),
        F.col("_shard").alias("_at"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"),
    )
    inside = (
        Window.partitionBy("source", "_shard")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = sharded.withColumn("_start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_at"))
    return placed.join(offsets, same).select(
        "source",
        "doc_id",
        "size",
        F.floor((F.col("_offset") + F.col("_start")) / block_chars).alias("block"),
    )


def _flow(blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks the flow has passed when a source runs out, and when; it is even in between.

    A source of weight w passes w blocks a unit of time.
    """
    ends = blocks / weights
    order = np.argsort(ends, kind="stable")
    still_open = weights.sum() - np.cumsum(weights[order])
    still_open[-1] = 0
    passed = np.cumsum(blocks[order]) + ends[order] * np.maximum(still_open, 0)
    return np.append(0, passed), np.append(0, ends[order])


def earliest_deadline_first(blocks: list[int], weights: list[float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which source fills each slot, and with which of its blocks, for sources with so many `blocks`.

    All `weights` are above 0.  The slots come in batches, in order; only the
    next block of each source is kept in memory.
    """
    if not blocks:
        return
    share = np.array(weights, float) / sum(weights)
    passed, times = _flow(np.array(blocks, np.int64), share)
    share = share.tolist()
    done = [0] * len(blocks)
    later = [(0.0, i) for i in range(len(blocks))]
    released: list[tuple[float, int]] = []
    for first in range(0, sum(blocks), _BATCH_SLOTS):
        slots = np.arange(first, min(first + _BATCH_SLOTS, sum(blocks)))
        # A block that begins where a slot ends is released in the next one, whatever the rounding.
        until = np.interp(slots + 1, passed, times) * (1 - _ROUNDING)
        chosen, nth = np.empty(len(slots), np.int64), np.empty(len(slots), np.int64)
        for slot, end in enumerate(until.tolist()):
            while later and (later[0][0] < end or not released):
                _, i = heappop(later)
                heappush(released, ((done[i] + 1) / share[i], i))
            _, i = heappop(released)
            chosen[slot], nth[slot] = i, done[i]
            done[i] += 1
            if done[i] < blocks[i]:
                heappush(later, (done[i] / share[i], i))
        yield chosen, nth


def _planned(spark: SparkSession, sources: list[str | None], blocks: list[int], weights: list[float]) -> DataFrame:
    """The slot of every block: _source, _block, position.

    Each choice depends on the one before, so they are made in one place; every
    batch is written out before the next one is planned.
    """
    path, first = work_dir(spark, "mixing-plan"), 0
    spark.createDataFrame([], _PLAN).write.parquet(path)
    names = pa.array(sources, pa.string())
    for chosen, nth in earliest_deadline_first(blocks, weights):
        position = np.arange(first, first + len(chosen))
        first += len(chosen)
        batch = pa.table({"_source": names.take(pa.array(chosen)), "_block": nth, "position": position})
        spark.createDataFrame(batch).write.mode("append").parquet(path)
    plan = spark.read.schema(_PLAN).parquet(path)
    return F.broadcast(plan) if first <= MAX_BROADCAST_ROWS else plan


def _weights(totals: list[Row], given: dict[str, float] | None, frame_blocks: int, temperature: float) -> list[float]:
    if not given:
        return [row["total"] ** temperature for row in totals]
    found = [max(given.get(row["source"] or "", 0.0), 0.0) for row in totals]
    least = (sum(found) or 1.0) / frame_blocks
    return [weight or least for weight in found]


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    block_chars: int = BLOCK_CHARS,
    frame_blocks: int = FRAME_BLOCKS,
    temperature: float = TEMPERATURE,
) -> DataFrame:
    """Place every document of `docs` (doc_id, source, text; more columns are ignored) in the mixed order.

    `weights` gives each source's target share; a source without one weighs one
    block in `frame_blocks` of the others.  Without `weights` a source weighs
    its size to the power `temperature`, which keeps a huge source from crowding
    out the small ones.

    Returns doc_id, source, size (code points, 1 at least), block (of its
    source) and position (of that block among all blocks, from 0).  Rows that
    share source and doc_id are placed together as one row; a null source is a
    source of its own; null texts have size 1; a document larger than a block
    leaves the block numbers that it spans empty.  An empty table gives no rows.
    """
    sizes = materialize(
        docs.select("source", F.col("doc_id").cast("long"), _text_size().alias("size"))
        .groupBy("source", "doc_id")
        .agg(F.sum("size").alias("size"))
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("total")).orderBy("source").collect()
    plan = _planned(
        docs.sparkSession,
        [row["source"] for row in totals],
        [-(-row["total"] // block_chars) for row in totals],
        _weights(totals, weights, frame_blocks, temperature),
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    return (
        _source_blocks(sizes, block_chars)
        .join(plan, same)
        .select("doc_id", "source", "size", "block", "position")
    )

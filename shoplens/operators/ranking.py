"""Exact global ranking without a single-partition window.

`row_number()` over a window with no partition key moves every row into one
task.  For customer-sized tables that is the one plan shape that cannot
scale, so the rank is built from distributed pieces instead:

1. range-partition on the full sort key and sort within each partition, so
   partition p holds a contiguous, ordered slice of the global order; the key
   must be a total order (end it with a unique id), which also lets a heavy
   run of equal values spread over several partitions;
2. tag each row with its partition and its position inside the partition,
   and checkpoint: range bounds come from sampling, so the tagged rows must be
   fixed before they are counted;
3. count rows per partition (one row per partition), turn the counts into
   starting offsets with a running sum over that small table, broadcast it
   (its size is the partition count, chosen here), and add the offset to the
   local position.

Cost: one range shuffle and one checkpoint write per ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir, shuffle_partitions

_PART = "_rank_part"
_SEQ = "_rank_seq"


def global_rank(
    df: DataFrame,
    order_by: list[str | Column],
    rank_col: str = "rank",
    count_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `rank_col`, the exact 1-based row number of each row in `order_by` order.

    `order_by` must order rows totally (ties are broken by the caller's last
    key, typically an id).  With `count_col`, the total row count is added
    too, which rank-based bucketing needs.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or shuffle_partitions(spark)
    tagged = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_part_rows"), F.min(_SEQ).alias("_part_first")
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PART,
        "_part_first",
        F.coalesce(F.sum("_part_rows").over(before), F.lit(0)).alias("_part_offset"),
        F.sum("_part_rows").over(Window.partitionBy()).alias("_all_rows"),
    )
    ranked = tagged.join(F.broadcast(offsets), _PART).withColumn(
        rank_col, F.col("_part_offset") + (F.col(_SEQ) - F.col("_part_first")) + 1
    )
    if count_col:
        ranked = ranked.withColumn(count_col, F.col("_all_rows"))
    return ranked.drop(_PART, _SEQ, "_part_first", "_part_offset", "_all_rows")


def ranks_per_measure(
    df: DataFrame,
    key: str,
    measures: list[str],
    value_type: str = "decimal(18,2)",
    count_col: str = "n",
    num_partitions: int | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `<measure>_rank` for every measure: the exact rank of (value, key) ascending.

    All measures are ranked in one pass: each row is unpivoted into one row
    per measure, (measure, value, key) is range-partitioned and sorted once,
    and a rank is a row's position within its measure.  Every measure's rows
    form a contiguous run of partitions, so the offsets table holds at most
    one row per (partition, measure) — bounded by the partition count times
    the number of measures — and is broadcast.  The ranks are pivoted back
    with one shuffle on `key` (one row per measure and key, no skew).

    With `within`, rows are ranked among those with equal values in these columns,
    in the same single sort; the offsets table then has at most one row more per
    such group and measure.

    `df` must have one row per `key` (and `within`); measure values must fit `value_type`
    exactly (they are restored to their own types afterwards).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or shuffle_partitions(spark)
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("_m"), F.col(m).cast(value_type).alias("_v"))
            for i, m in enumerate(measures)
        ]
    )
    keys, groups = [*within, key], [*within, "_m"]
    long = df.select(*keys, F.explode(entries).alias("_e")).select(*keys, "_e._m", "_e._v")
    order = [*groups, "_v", key]
    tagged = (
        long.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy(_PART, *groups).agg(
        F.count(F.lit(1)).alias("_part_rows"), F.min(_SEQ).alias("_part_first")
    )
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PART,
        *groups,
        "_part_first",
        F.coalesce(F.sum("_part_rows").over(before), F.lit(0)).alias("_part_offset"),
        F.sum("_part_rows").over(Window.partitionBy(*groups)).alias("_m_rows"),
    )
    ranked = tagged.join(F.broadcast(offsets), [_PART, *groups]).select(
        *keys,
        "_m",
        "_v",
        (F.col("_part_offset") + (F.col(_SEQ) - F.col("_part_first")) + 1).alias("_rank"),
        "_m_rows",
    )
    types = dict(df.dtypes)
    pivoted = ranked.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("_m") == i, F.col("_v"))).cast(types[m]).alias(m)
            for i, m in enumerate(measures)
        ],
        *[
            F.max(F.when(F.col("_m") == i, F.col("_rank"))).alias(f"{m}_rank")
            for i, m in enumerate(measures)
        ],
        F.max("_m_rows").alias(count_col),
    )
    others = [c for c in df.columns if c not in keys and c not in measures]
    if others:
        pivoted = pivoted.join(df.select(*keys, *others), keys)
    return pivoted


"""The score history: every buyer's scores at many past dates, from one pass over the orders.

An order counts at every snapshot date after its own date.  Orders are first reduced
to one row per buyer and snapshot interval, so a buyer has at most one row per date
however many orders it made; running totals over these few rows give the measures
at each date.  All dates and measures are then ranked by one distributed sort.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import ranks_per_measure
from shoplens.plans.rfm import QUANTILE, SCORE_COLUMNS, score_ranked, valid_orders
from shoplens.sources.schemas import MONEY_SUM


def month_starts(first: str, last: str) -> list[_dt.date]:
    """The first days of all months from `first` to `last`."""
    day, end, found = _dt.date.fromisoformat(first), _dt.date.fromisoformat(last), []
    while day <= end:
        found.append(day)
        day = (day.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)
    return found


def measures_at_dates(orders: DataFrame, dates: Sequence[_dt.date]) -> DataFrame:
    """Recency, frequency and monetary value per buyer and date, from the orders before that date."""
    days = sorted(set(dates))
    known = F.array(*[F.lit(d) for d in days])
    # The first date that an order counts at, by its place in the list of dates.
    since = F.size(F.filter(known, lambda day: day <= F.col("order_date")))
    steps = (
        valid_orders(orders)
        .where(F.col("order_date") < F.lit(days[-1]))
        .groupBy("customer_id", since.alias("since"))
        .agg(
            F.max("order_date").alias("latest"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").alias("amount"),
        )
    )
    by_date = Window.partitionBy("customer_id").orderBy("since")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    totals = steps.select(
        "customer_id",
        F.max("latest").over(so_far).alias("latest"),
        F.sum("orders").over(so_far).cast("int").alias("frequency"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast(MONEY_SUM).alias("monetary"),
        # These totals hold until the buyer's next row.
        F.slice(
            known,
            F.col("since") + 1,
            F.coalesce(F.lead("since").over(by_date), F.lit(len(days))) - F.col("since"),
        ).alias("held"),
    )
    return totals.withColumn("snapshot_date", F.explode("held")).select(
        "customer_id",
        "snapshot_date",
        F.datediff("snapshot_date", "latest").alias("recency"),
        "frequency",
        "monetary",
    )


def score_history(orders: DataFrame, dates: Sequence[_dt.date]) -> DataFrame:
    """Scores of all buyers at each date, every date ranking its own buyers.

    `orders` has one row per order id.  A date without buyers has no rows.
    """
    ranked = ranks_per_measure(
        measures_at_dates(orders, dates),
        "customer_id",
        ["recency", "frequency", "monetary"],
        within=["snapshot_date"],
    ).withColumnsRenamed({"recency_rank": "r_rank", "frequency_rank": "f_rank", "monetary_rank": "m_rank"})
    return score_ranked(ranked, QUANTILE).select("snapshot_date", *SCORE_COLUMNS)


def backfill_history(orders: DataFrame, dates: Sequence[_dt.date], table_path: str) -> DataFrame:
    """Write the scores at `dates` into a history table partitioned by date; returns the table.

    Only these dates' partitions are replaced, so running it again leaves one row per
    customer and date, and other dates stay as they are.
    """
    scores = score_history(orders, dates)
    (
        scores.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(table_path)
    )
    stored = orders.sparkSession.read.schema(scores.schema).parquet(table_path)
    return stored.select("customer_id", "snapshot_date", *SCORE_COLUMNS[1:])

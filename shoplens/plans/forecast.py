"""The chance that a buyer orders again soon.

A buyer is described by what was known at a cutoff date: how many orders, how
recent, over how long a time, and how many of late.  The model learns from earlier
cutoffs, each a whole `horizon` before the next, whose outcome was known before the
forecast date; it is then applied at the forecast date itself.  Later orders serve
only to say afterwards who did order again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.checkpoints import materialize
from shoplens.plans.rfm import valid_orders

RECENT_DAYS = (90, 180, 365)
PAST_CUTOFFS = 3
FEATURES = ["log_orders", "log_recency", "log_rate", "silence", *[f"log_last_{days}" for days in RECENT_DAYS]]


def buyers_at(orders: DataFrame, cutoffs: list[_dt.date], horizon: int) -> DataFrame:
    """Each buyer at each cutoff: the features, and whether it orders in the `horizon` days from there.

    One pass over the orders serves all cutoffs.
    """
    cutoff = F.explode(F.array(*[F.lit(c) for c in cutoffs])).alias("cutoff")
    age = F.datediff("cutoff", "order_date")
    known = orders.select("customer_id", "order_date", cutoff).withColumn("age", age).where(age > -horizon)
    per_buyer = known.groupBy("cutoff", "customer_id").agg(
        F.count_if(F.col("age") > 0).alias("orders"),
        F.min(F.when(F.col("age") > 0, F.col("age"))).alias("recency"),
        F.max("age").alias("tenure"),
        F.max(F.col("age") <= 0).alias("reordered"),
        *[F.count_if(F.col("age").between(1, days)).alias(f"last_{days}") for days in RECENT_DAYS],
    )
    rate = (F.col("orders") + 0.5) / (F.col("tenure") + 60)
    return per_buyer.where("orders > 0").select(
        "cutoff",
        "customer_id",
        "reordered",
        F.log("orders").alias("log_orders"),
        F.log("recency").alias("log_recency"),
        F.log(rate).alias("log_rate"),
        # How many orders the buyer would usually have placed since the last one.
        F.log1p(F.col("recency") * rate).alias("silence"),
        *[F.log1p(f"last_{days}").alias(f"log_last_{days}") for days in RECENT_DAYS],
    )


def _chance(train: DataFrame, buyers: DataFrame) -> tuple[DataFrame, Column]:
    """`buyers` and the probability of reordering that `train` teaches."""
    seen = train.agg(F.count(F.lit(1)).alias("n"), F.count_if("reordered").alias("again")).first()
    if not 0 < seen["again"] < seen["n"]:
        # Nothing to tell buyers apart by.
        return buyers, F.lit((seen["again"] + 1) / (seen["n"] + 2))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    labelled = assembler.transform(train.withColumn("label", F.col("reordered").cast("double")))
    model = LogisticRegression(regParam=1e-4, maxIter=100).fit(labelled.select("features", "label"))
    return model.transform(assembler.transform(buyers)), vector_to_array("probability")[1]


def reorder_forecast(orders: DataFrame, as_of: str | _dt.date, horizon: int = 90) -> DataFrame:
    """probability and reordered for every buyer with a valid order before `as_of`.

    `orders` has one row per order id.  `probability` depends on earlier orders alone,
    and is rounded so that the order in which sums are formed does not show.  Without
    two kinds of outcome to learn from, all buyers get the same probability.
    """
    day = _dt.date.fromisoformat(str(as_of))
    placed = valid_orders(orders).select("customer_id", "order_date")
    past = [day - _dt.timedelta(days=horizon * n) for n in range(1, PAST_CUTOFFS + 1)]
    train = materialize(buyers_at(placed.where(F.col("order_date") < F.lit(day)), past, horizon))
    buyers, chance = _chance(train, buyers_at(placed, [day], horizon))
    return buyers.select("customer_id", F.round(chance, 6).alias("probability"), "reordered")

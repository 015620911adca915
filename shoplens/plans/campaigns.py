"""Control groups and the removal of personal data."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import ranks_per_measure

CUSTOMER_COLUMNS = [
    "customer_id", "last_name", "first_name", "email", "phone", "city", "postal_code", "signup_date"
]


def control_group(scores: DataFrame, seed: int, one_in: int = 10) -> DataFrame:
    """Mark the buyers that a campaign leaves out: one in `one_in` of each segment, rounded down.

    Each buyer draws a number from its id and the seed, so the groups don't depend on
    the order of rows, and the lowest numbers of a segment are left out.  They are
    found by one distributed sort, since a segment may hold most buyers.
    """
    drawn = scores.select("customer_id", "segment", F.xxhash64("customer_id", F.lit(seed)).alias("draw"))
    ranked = ranks_per_measure(drawn, "customer_id", ["draw"], "bigint", within=["segment"])
    left_out = F.col("draw_rank") <= F.floor(F.col("n") / one_in)
    return ranked.select("customer_id", "segment", left_out.alias("control"))


def anonymise_customers(
    customers: DataFrame, orders: DataFrame, keep_from: str | _dt.date, target_path: str
) -> DataFrame:
    """Write the customer table without the personal data of inactive customers; returns it.

    Inactive customers signed up before `keep_from` and have no order, of any status,
    from that day on.  They keep their id, city and signup date, so reports stay as
    they are, and get an e-mail address of their own, which must be filled and unique.
    Running this on its own result changes nothing.  `customers` has one row per id.
    """
    day = F.lit(str(keep_from)).cast("date")
    active = orders.where(F.col("order_date") >= day).select("customer_id").distinct()
    marked = customers.join(active.withColumn("ordered", F.lit(True)), "customer_id", "left")
    gone = F.col("ordered").isNull() & (F.col("signup_date") < day)
    replaced = {
        "last_name": F.lit("anonymous"),
        "first_name": F.lit("anonymous"),
        "email": F.concat(F.col("customer_id").cast("string"), F.lit("@anonymous.invalid")),
        "phone": F.lit(None).cast("string"),
        "postal_code": F.lit(None).cast("string"),
    }
    columns = [
        F.when(F.col("anonymised"), replaced[c]).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
        for c in CUSTOMER_COLUMNS
    ]
    result = marked.withColumn("anonymised", F.coalesce(gone, F.lit(False))).select(*columns, "anonymised")
    result.write.mode("overwrite").parquet(target_path)
    return customers.sparkSession.read.schema(result.schema).parquet(target_path)

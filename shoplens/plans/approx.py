"""Approximate variants of exact reports, for when a sketch is enough.

Both use mergeable sketches that Spark combines partial-then-final, so no
group or quantile gathers its rows in one place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.orders import is_valid_order
from shoplens.plans.reports import with_city_group
from shoplens.plans.rfm import buyer_measures

QUINTILE_POINTS = [0.2, 0.4, 0.6, 0.8]


def approx_monetary_quintiles(
    orders: DataFrame, as_of: str | _dt.date | None = None, accuracy: int = 10000
) -> DataFrame:
    """Monetary scores 1-5 from approximate quintile cut points.

    The four cut points come from one `percentile_approx` over all buyers
    (rank error at most n / accuracy) and are attached as one scalar
    subquery; a buyer's score is 1 plus the number of cut points strictly
    below its monetary value, so the score never falls as monetary grows.
    This needs no global sort, unlike the exact rank quantiles.
    """
    measures = buyer_measures(orders, as_of).select("customer_id", "monetary")
    cuts = measures.select(F.percentile_approx("monetary", QUINTILE_POINTS, accuracy)).scalar()
    below = sum(
        F.when(cuts[i] < F.col("monetary"), F.lit(1)).otherwise(F.lit(0))
        for i in range(len(QUINTILE_POINTS))
    )
    return measures.select("customer_id", "monetary", (below + 1).cast("int").alias("m_score"))


def approx_buyers_per_city(
    orders: DataFrame, customers: DataFrame, relative_sd: float = 0.01
) -> DataFrame:
    """Approximate distinct buyers per city group (spellings folded).

    Buyer ids are reduced to distinct ids before the customer join, so a
    customer with many orders is one row there; the count per city is a
    HyperLogLog++ sketch with the given relative standard deviation.
    """
    buyers = orders.filter(is_valid_order("status")).select("customer_id").distinct()
    return (
        with_city_group(customers)
        .join(buyers, "customer_id", "left_semi")
        .groupBy(F.col("city_group").alias("city"))
        .agg(F.approx_count_distinct("customer_id", relative_sd).alias("buyers"))
    )

"""RFM scoring: recency, frequency and monetary value per buyer.

A buyer is a customer id with at least one valid (not cancelled) order.  Each
measure is ranked over all buyers, exactly, by (value, customer_id), and the
rank becomes a score 1-5 by one of two rules (see `shoplens.functions.
quintiles`): a quantile cut of the ranks, used by the daily scoring job, or
five equal-count tiles, used by the published RFM view.  Low recency is good,
so its score is inverted.  The three scores add up to 3-15, which maps to a
segment label.

Plan shape: orders are de-duplicated by order id (one shuffle, even), reduced
to one row per buyer with partial aggregation before the shuffle on the
customer id, so a customer holding a large share of all orders costs one row
per map task.  The three rankings are distributed range sorts
(`shoplens.operators.ranking`); nothing passes through one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.orders import is_valid_order
from shoplens.functions.quintiles import equal_tile, quantile_cut
from shoplens.functions.segments import segment_label
from shoplens.operators.ranking import global_rank, ranks_per_measure
from shoplens.plans.reports import fold_cities
from shoplens.sources.schemas import MONEY_SUM

QUANTILE = "quantile"
TILE = "tile"

SCORE_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "segment",
]


def as_of_column(as_of: str | _dt.date | None) -> Column:
    """The snapshot date: a given date, or today when none is given."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders that count for scoring: every order that is not cancelled."""
    return orders.filter(is_valid_order("status"))


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def buyer_measures(orders: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """One row per buyer: days since the latest valid order, order count, revenue.

    `orders` must hold one row per order id.  Later orders than `as_of` give a
    negative recency, as they would for a snapshot recomputed in the past.
    """
    return valid_orders(orders).groupBy("customer_id").agg(
        F.datediff(as_of_column(as_of), F.max("order_date")).alias("recency"),
        F.count(F.lit(1)).cast("int").alias("frequency"),
        F.coalesce(F.sum("total_amount").cast(MONEY_SUM), zero_money()).alias("monetary"),
    )


def rank_measures(measures: DataFrame) -> DataFrame:
    """Add r_rank, f_rank, m_rank (1..n by value then customer id) and n.

    The three rankings share one distributed sort (see `ranks_per_measure`).
    """
    ranked = ranks_per_measure(measures, "customer_id", ["recency", "frequency", "monetary"])
    return ranked.withColumnsRenamed(
        {"recency_rank": "r_rank", "frequency_rank": "f_rank", "monetary_rank": "m_rank"}
    )


def _bucket(method: str, rank: str) -> Column:
    if method == QUANTILE:
        return quantile_cut(rank, "n")
    if method == TILE:
        return equal_tile(rank, "n")
    raise ValueError(f"unknown scoring method {method!r}")


def recency_score(method: str) -> Column:
    inverted = 6 - _bucket(method, "r_rank")
    if method == QUANTILE:
        # With a single buyer the quantile cut has one bin, labelled 1.
        return F.when(F.col("n") <= 1, F.lit(1)).otherwise(inverted).cast("int")
    return inverted.cast("int")


def score_ranked(ranked: DataFrame, method: str = QUANTILE) -> DataFrame:
    """Scores, their sum and the segment from ranked measures."""
    scored = ranked.withColumns(
        {
            "r_score": recency_score(method),
            "f_score": _bucket(method, "f_rank"),
            "m_score": _bucket(method, "m_rank"),
        }
    )
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.withColumn("rfm_score", total.cast("int")).withColumn(
        "segment", segment_label("rfm_score")
    )


def rfm_scores(
    orders: DataFrame, as_of: str | _dt.date | None = None, method: str = QUANTILE
) -> DataFrame:
    """Scores of every buyer for one snapshot date (no customer row needed)."""
    ranked = rank_measures(buyer_measures(orders, as_of))
    return score_ranked(ranked, method).select(
        *SCORE_COLUMNS, as_of_column(as_of).alias("snapshot_date")
    )


def rfm_quantile(orders: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """The daily scoring: quantile-cut scores of every buyer at `as_of`."""
    return rfm_scores(orders, as_of, QUANTILE)


def rfm_ntile(
    orders: DataFrame, customers: DataFrame, as_of: str | _dt.date | None = None
) -> DataFrame:
    """The RFM view: buyers with a customer row, equal-count tile scores.

    Orders of unknown customers are dropped before ranking, so n counts only
    buyers that exist as customers.
    """
    contact = customers.select("customer_id", "last_name", "first_name", "email", "city")
    measures = buyer_measures(orders, as_of).join(
        contact.select("customer_id"), "customer_id", "left_semi"
    )
    scored = score_ranked(rank_measures(measures), TILE)
    return scored.join(contact, "customer_id").select(
        "customer_id",
        "last_name",
        "first_name",
        "email",
        "city",
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        "segment",
    )


def publish_rfm_view(view: DataFrame, name: str = "v_rfm_customers") -> DataFrame:
    """Register the RFM view for SQL users under `name`."""
    view.createOrReplaceTempView(name)
    return view


def rfm_base(
    orders: DataFrame, customers: DataFrame, as_of: str | _dt.date | None = None
) -> DataFrame:
    """Measures for every customer; no valid order gives (null, 0, 0.00)."""
    measures = buyer_measures(orders, as_of)
    return (
        customers.select("customer_id", "last_name", "first_name", "email")
        .join(measures, "customer_id", "left")
        .select(
            "customer_id",
            "last_name",
            "first_name",
            "email",
            "recency",
            F.coalesce("frequency", F.lit(0)).cast("int").alias("frequency"),
            F.coalesce("monetary", zero_money()).alias("monetary"),
        )
        .orderBy(F.desc("monetary"), "customer_id")
    )


def rfm_leaderboard(view: DataFrame) -> DataFrame:
    """The view ranked by total score, best first, ties by customer id."""
    ranked = global_rank(
        view.select("customer_id", "rfm_score", "segment", "recency", "frequency", "monetary"),
        [F.desc("rfm_score"), F.asc("customer_id")],
        "position",
    )
    return ranked.select(
        F.col("position").cast("int"),
        "customer_id",
        F.col("rfm_score").cast("int"),
        "segment",
        "recency",
        "frequency",
        "monetary",
    )


def segment_sizes(scores: DataFrame) -> DataFrame:
    """Customers per segment label that occurs."""
    return scores.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def rfm_method_diff(orders: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """Buyers whose quantile-cut and equal-tile scores differ in R, F or M.

    Both rules read the same three rankings, so the ranking work is done once.
    """
    ranked = rank_measures(buyer_measures(orders, as_of))
    both = ranked.select(
        "customer_id",
        recency_score(QUANTILE).alias("r_cut"),
        _bucket(QUANTILE, "f_rank").alias("f_cut"),
        _bucket(QUANTILE, "m_rank").alias("m_cut"),
        recency_score(TILE).alias("r_tile"),
        _bucket(TILE, "f_rank").alias("f_tile"),
        _bucket(TILE, "m_rank").alias("m_tile"),
    )
    return both.filter(
        (F.col("r_cut") != F.col("r_tile"))
        | (F.col("f_cut") != F.col("f_tile"))
        | (F.col("m_cut") != F.col("m_tile"))
    )


def score_preview(scores: DataFrame, k: int = 10) -> DataFrame:
    """The k scored customers with the lowest ids (a top-k, not a sample)."""
    return scores.select(*SCORE_COLUMNS).orderBy("customer_id").limit(k)


def segment_revenue(scores: DataFrame) -> DataFrame:
    """Buyers, revenue and mean revenue per segment."""
    return scores.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast(MONEY_SUM).alias("revenue"),
        (F.sum("monetary").cast("double") / F.count(F.lit(1))).alias("avg_monetary"),
    )


def score_distribution(quantile_scores: DataFrame, tile_scores: DataFrame) -> DataFrame:
    """Buyers per total score 3..15 under both rules, zero where none."""
    spark = quantile_scores.sparkSession
    scores = spark.range(3, 16).select(F.col("id").cast("int").alias("rfm_score"))
    q = quantile_scores.groupBy("rfm_score").agg(F.count(F.lit(1)).alias("quantile_customers"))
    t = tile_scores.groupBy("rfm_score").agg(F.count(F.lit(1)).alias("tile_customers"))
    return (
        scores.join(q, "rfm_score", "left")
        .join(t, "rfm_score", "left")
        .select(
            "rfm_score",
            F.coalesce("quantile_customers", F.lit(0)).alias("quantile_customers"),
            F.coalesce("tile_customers", F.lit(0)).alias("tile_customers"),
        )
    )


def surrogate_keys(new_scores: DataFrame, stored: DataFrame) -> DataFrame:
    """New row keys for a day's scores: largest stored key plus rank by customer id.

    The largest stored key is a scalar subquery; the rank is the distributed
    exact rank.
    """
    top = stored.select(F.coalesce(F.max("rfm_id"), F.lit(0)).cast("long")).scalar()
    ranked = global_rank(new_scores.select("customer_id"), ["customer_id"], "_new_rank")
    return ranked.select("customer_id", (top + F.col("_new_rank")).alias("rfm_id"))


def segment_city_mix(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Scored buyers per city group and segment (buyers without a customer row left out).

    Scores are joined to the customers (one row per customer on both sides)
    and counted per city as it is spelled; the counts are then added up per
    city group.
    """
    per_spelling = (
        scores.select("customer_id", "segment")
        .join(customers.select("customer_id", "city"), "customer_id")
        .groupBy("city", "segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return fold_cities(per_spelling, customers).groupBy("city", "segment").agg(F.sum("customers").alias("customers"))

"""What each customer spends most on: a favourite category and a favourite brand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import folded
from shoplens.operators.ranking import global_rank
from shoplens.plans.reports import sales_lines
from shoplens.sources.schemas import MONEY_SUM


def brand_names(products: DataFrame) -> DataFrame:
    """Each stored brand spelling and its brand's name, the smallest spelling of all that compare equal."""
    spellings = products.where("brand is not null").select("brand").distinct().withColumn("_key", folded("brand"))
    names = spellings.groupBy("_key").agg(F.min("brand").alias("brand_name"))
    return spellings.join(names, "_key").select("brand", "brand_name")


def customer_preferences(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """The category and the brand with each customer's highest spend on valid orders.

    Ties go to the lowest category id and the smallest brand name.  Categories and brands
    are numbered in that order, and lines carry only the numbers.  They are summed per
    customer, category and brand before a customer's sums are brought together, so
    one with very many orders takes no more room than the catalogue has such pairs.
    """
    named = products.join(
        categories.select("category_id", F.col("name").alias("category")), "category_id"
    ).join(brand_names(products), "brand", "left")
    kinds = global_rank(named.select("category_id", "category").distinct(), ["category_id", "category"], "kind")
    brands = global_rank(named.select("brand_name").dropna().distinct(), ["brand_name"], "brand_rank")
    goods = (
        named.join(kinds.withColumnsRenamed({"category_id": "_id", "category": "_name"}),
                   (F.col("category_id") == F.col("_id")) & F.col("category").eqNullSafe(F.col("_name")))
        .join(brands, "brand_name", "left")
        .select("product_id", "kind", "brand_rank")
    )
    spent = (
        sales_lines(orders, lines)
        .join(goods, "product_id")
        .groupBy("customer_id", "kind", "brand_rank")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("spend"))
        .repartition("customer_id")
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    none = F.lit(None).cast("long")
    choices = F.array(
        F.struct("kind", none.alias("brand_rank")), F.struct(none.alias("kind"), F.col("brand_rank"))
    )
    totals = (
        spent.select("customer_id", F.explode(choices).alias("choice"), "spend")
        .groupBy("customer_id", "choice.kind", "choice.brand_rank")
        .agg((-F.sum("spend")).cast(MONEY_SUM).alias("owed"))
    )
    best = totals.groupBy("customer_id").agg(
        F.min(F.when(F.col("kind").isNotNull(), F.struct("owed", "kind"))).alias("c"),
        F.min(F.when(F.col("brand_rank").isNotNull(), F.struct("owed", "brand_rank"))).alias("b"),
    )
    return (
        best.select("customer_id", "c.kind", F.col("c.owed").alias("c_owed"), "b.brand_rank", F.col("b.owed").alias("b_owed"))
        .join(kinds, "kind")
        .join(brands, "brand_rank", "left")
        .select(
            "customer_id",
            "category_id",
            "category",
            (-F.col("c_owed")).cast(MONEY_SUM).alias("category_spend"),
            F.col("brand_name").alias("brand"),
            (-F.col("b_owed")).cast(MONEY_SUM).alias("brand_spend"),
        )
    )

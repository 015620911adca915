"""Customer accounts: merging those of one person, and deleting those nothing refers to."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import folded
from shoplens.operators.checkpoints import materialize
from shoplens.plans.quality import FOREIGN_KEYS
from shoplens.plans.rfm import valid_orders
from shoplens.sources.schemas import ORDERS, TABLES


def shared_accounts(customers: DataFrame) -> DataFrame:
    """account_id and customer_id of each account that is merged into another one.

    Accounts belong together if the shop's comparison finds their e-mails equal; the
    lowest id is kept.  Missing and blank e-mails match nothing.  Kept accounts have
    no row, so the result is small, and merging again finds nothing to change.
    """
    people = customers.where(F.col("email").rlike(r"(?U)\S")).select(
        F.col("customer_id").alias("account_id"), folded("email").alias("_email")
    )
    kept = people.groupBy("_email").agg(F.min("account_id").alias("customer_id"), F.count(F.lit(1)).alias("_n"))
    return (
        people.join(kept.where("_n > 1"), "_email")
        .where("account_id <> customer_id")
        .select("account_id", "customer_id")
    )


def merge_accounts(orders: DataFrame, customers: DataFrame, out_dir: str) -> DataFrame:
    """Write the orders under the kept accounts; returns them with the account they came from.

    `out_dir/merged_accounts` lists each merged account with its kept one, and
    `out_dir/shop_orders` has every order with its customer replaced.  Accounts without
    a customer row keep their orders.
    """
    spark = orders.sparkSession
    merged = materialize(shared_accounts(customers))
    merged.write.mode("overwrite").parquet(f"{out_dir}/merged_accounts")
    moved = orders.withColumnRenamed("customer_id", "account_id").join(merged, "account_id", "left").select(
        "order_id",
        F.coalesce("customer_id", "account_id").alias("customer_id"),
        "account_id",
        "order_date",
        "total_amount",
        "status",
    )
    moved.write.mode("overwrite").parquet(f"{out_dir}/shop_orders")
    return spark.read.schema(moved.schema).parquet(f"{out_dir}/shop_orders")


def without_valid_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """customer_id of every customer who never placed an order that counts."""
    return customers.select("customer_id").join(valid_orders(orders), "customer_id", "left_anti")


def count_references(tables: Mapping[str, DataFrame], parent: str) -> DataFrame:
    """row_id, blocked_by and reference_count for each key of `parent` that other tables refer to.

    Rows are counted per table and key before they are shuffled, so a key that very
    many rows refer to costs each task one row.
    """
    key = TABLES[parent][1]
    counted = [
        tables[child].groupBy(F.col(column).alias("row_id")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("child", F.lit(child))
        for child, column, target in FOREIGN_KEYS
        if target == parent and column == key and child in tables
    ]
    return (
        reduce(DataFrame.unionByName, counted)
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list("child")).alias("blocked_by"), F.sum("n").alias("reference_count"))
    )


def delete_unreferenced(
    tables: Mapping[str, DataFrame], requested: Mapping[str, DataFrame], out_dir: str
) -> DataFrame:
    """Delete the requested rows that nothing refers to; report on every requested key.

    `requested` has, per parent table, a DataFrame whose only column is its key.  Each
    parent table is written to `out_dir/<table>` without its deleted rows; the tables
    that refer to it are never changed.
    """
    reports = []
    for parent, keys in requested.items():
        key = TABLES[parent][1]
        wanted = keys.select(F.col(key).alias("row_id")).distinct()
        report = wanted.join(count_references(tables, parent), "row_id", "left").select(
            F.lit(parent).alias("table_name"),
            "row_id",
            F.col("blocked_by").isNull().alias("deleted"),
            F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by"),
            F.coalesce("reference_count", F.lit(0)).cast("long").alias("reference_count"),
        )
        report = materialize(report)
        gone = report.where("deleted").select(F.col("row_id").alias(key))
        tables[parent].join(gone, key, "left_anti").write.mode("overwrite").parquet(f"{out_dir}/{parent}")
        reports.append(report)
    return reduce(DataFrame.unionByName, reports)

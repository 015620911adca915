"""Appending new customers and orders to the stored shop tables.

The shop's database checked each inserted row and gave it the next key.  Here a
whole batch is checked at once against the stored tables, under the same rules:

* accepted rows are appended with keys that continue the stored ones, in the order
  of the keys they arrived with;
* refused rows are kept in `refused_<table>` with their reasons, and take up neither
  a key nor a unique value;
* the result has one row per arriving row, and is stored as the batch's receipt.

`store` is a folder of tables partitioned by batch (`shoplens.operators.batches`).
Importing a batch again returns its receipt and changes nothing; an import that was
stopped is finished by running it again, before the next batch is imported.  One
import at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.orders import has_known_status, line_amount, normalized_status
from shoplens.functions.text import folded
from shoplens.operators.batches import read_batches, write_batch
from shoplens.operators.checkpoints import materialize
from shoplens.operators.ranking import global_rank
from shoplens.plans.quality import TEXT_LIMITS
from shoplens.sources.schemas import CUSTOMERS, MONEY, ORDER_LINES, ORDERS

ORDER_RECEIPT = "source_id long, order_id long, line_count long, total_amount decimal(10,2)"
CUSTOMER_RECEIPT = "source_id long, customer_id long, reason string"


def _receipt(spark: SparkSession, path: str, schema: str, batch: str) -> DataFrame:
    return read_batches(spark, path, schema).where(F.col("batch") == batch).drop("batch")


def _numbered(accepted: DataFrame, key: str, stored: DataFrame) -> DataFrame:
    """`accepted` with `new_<key>`: the largest stored key plus the row's place by `key`."""
    last = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    ranked = global_rank(accepted, [key], "_place")
    return ranked.withColumn(f"new_{key}", F.lit(last).cast("long") + F.col("_place")).drop("_place")


def _reasons(**broken: Column) -> Column:
    """The names of the rules that hold, in the given order."""
    return F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in broken.items()]))


def _marked(rows: DataFrame, parents: DataFrame, key: str, flag: str) -> DataFrame:
    """`rows` with `flag` true where `parents` holds their `key`, else null."""
    known = parents.select(F.col(key).alias("_parent")).distinct().withColumn(flag, F.lit(True))
    return rows.join(known, F.col(key) == F.col("_parent"), "left").drop("_parent")


def import_orders(
    store: str,
    batch: str,
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Append `orders` and their `lines` (one row per key each) to the stored tables.

    An order needs a known customer and status and a total that is not negative; a
    line an accepted order, a known product, a positive quantity and a price that is
    not negative.  Totals are computed from the accepted lines, which carry their
    order's new key.  Returns source_id, order_id, line_count and total_amount for
    every order, the last three null if it was refused.
    """
    spark = orders.sparkSession
    receipts = f"{store}/order_receipts"
    earlier = _receipt(spark, receipts, ORDER_RECEIPT, batch)
    if not earlier.isEmpty():
        return earlier
    others = F.col("batch") != batch
    stored_orders = read_batches(spark, f"{store}/shop_orders", ORDERS).where(others)
    stored_lines = read_batches(spark, f"{store}/order_lines", ORDER_LINES).where(others)

    checked = materialize(
        _marked(orders.select(ORDERS.names), customers, "customer_id", "_customer").select(
            *ORDERS.names,
            _reasons(
                unknown_customer=F.col("_customer").isNull(),
                unknown_status=~F.coalesce(has_known_status(), F.lit(False)),
                missing_total=F.col("total_amount").isNull(),
                negative_total=F.col("total_amount") < 0,
            ).alias("reasons"),
        )
    )
    refused = F.size("reasons") > 0
    accepted = _numbered(checked.where(~refused).drop("reasons"), "order_id", stored_orders)

    new_ids = accepted.select(F.col("order_id").alias("_order"), "new_order_id")
    with_order = lines.select(ORDER_LINES.names).join(new_ids, F.col("order_id") == F.col("_order"), "left")
    checked_lines = materialize(
        _marked(with_order, products, "product_id", "_product").select(
            *ORDER_LINES.names,
            "new_order_id",
            _reasons(
                refused_order=F.col("new_order_id").isNull(),
                unknown_product=F.col("_product").isNull(),
                no_quantity=~F.coalesce(F.col("quantity") > 0, F.lit(False)),
                no_price=~F.coalesce(F.col("unit_price") >= 0, F.lit(False)),
            ).alias("reasons"),
        )
    )
    accepted_lines = _numbered(checked_lines.where(~refused).drop("reasons"), "line_id", stored_lines)
    totals = accepted_lines.groupBy(F.col("new_order_id").alias("_order")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).alias("amount")
    )
    complete = materialize(
        accepted.join(totals, F.col("new_order_id") == F.col("_order"), "left").select(
            F.col("order_id").alias("source_id"),
            F.col("new_order_id").alias("order_id"),
            "customer_id",
            "order_date",
            F.coalesce("amount", F.lit(0)).cast(MONEY).alias("total_amount"),
            normalized_status().alias("status"),
            F.coalesce("lines", F.lit(0)).alias("line_count"),
        )
    )
    write_batch(complete.select(ORDERS.names), f"{store}/shop_orders", batch)
    appended = accepted_lines.drop("order_id", "line_id").withColumnsRenamed(
        {"new_order_id": "order_id", "new_line_id": "line_id"}
    )
    write_batch(appended.select(ORDER_LINES.names), f"{store}/order_lines", batch)
    write_batch(checked.where(refused), f"{store}/refused_orders", batch)
    write_batch(checked_lines.where(refused).drop("new_order_id"), f"{store}/refused_lines", batch)
    receipt = complete.select("source_id", "order_id", "line_count", "total_amount")
    none = [F.lit(None).cast(t).alias(c) for c, t in receipt.dtypes[1:]]
    write_batch(
        receipt.union(checked.where(refused).select("order_id", *none)), receipts, batch
    )
    return _receipt(spark, receipts, ORDER_RECEIPT, batch)


def import_customers(store: str, batch: str, customers: DataFrame) -> DataFrame:
    """Append `customers` (one row per customer_id) to the stored customer table.

    A row is refused for the first reason that applies: `missing` (no e-mail or city),
    `too_long` (a text longer than its column) or `email_taken` (the shop compares
    e-mails ignoring case, accents and trailing spaces; a stored customer has it, or
    an earlier row of the batch that was not refused).  So of the rows sharing a free
    e-mail, the first sound one gets it, in whatever order they are processed.
    Returns source_id, customer_id (null if refused) and reason.
    """
    spark = customers.sparkSession
    receipts = f"{store}/customer_receipts"
    earlier = _receipt(spark, receipts, CUSTOMER_RECEIPT, batch)
    if not earlier.isEmpty():
        return earlier
    table = f"{store}/shop_customers"
    stored = read_batches(spark, table, CUSTOMERS).where(F.col("batch") != batch)

    too_long = F.lit(False)
    for column, limit in TEXT_LIMITS["shop_customers"].items():
        too_long = too_long | F.coalesce(F.char_length(column) > limit, F.lit(False))
    unfit = F.when(F.col("email").isNull() | F.col("city").isNull(), "missing").when(too_long, "too_long")
    checked = materialize(customers.select(*CUSTOMERS.names, unfit.alias("unfit")))
    wanted = checked.where("unfit is null").select("customer_id", folded("email").alias("_email"))
    taken = stored.where("email is not null").select(folded("email").alias("_email")).distinct()
    free = wanted.join(taken, "_email", "left_anti")
    first = free.groupBy("_email").agg(F.min("customer_id").alias("customer_id")).select("customer_id")
    accepted = _numbered(checked.join(first, "customer_id", "left_semi").drop("unfit"), "customer_id", stored)

    keys = accepted.select(F.col("customer_id").alias("_source"), "new_customer_id")
    judged = materialize(
        checked.join(keys, F.col("customer_id") == F.col("_source"), "left").withColumn(
            "reason", F.when(F.col("_source").isNull(), F.coalesce("unfit", F.lit("email_taken")))
        )
    )
    kept = judged.where("reason is null")
    appended = kept.withColumn("customer_id", F.col("new_customer_id")).select(CUSTOMERS.names)
    write_batch(appended, table, batch)
    refused = judged.where("reason is not null").select(*CUSTOMERS.names, "reason")
    write_batch(refused, f"{store}/refused_customers", batch)
    receipt = judged.select(
        F.col("customer_id").alias("source_id"), F.col("new_customer_id").alias("customer_id"), "reason"
    )
    write_batch(receipt, receipts, batch)
    return _receipt(spark, receipts, CUSTOMER_RECEIPT, batch)

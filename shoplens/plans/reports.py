"""Sales reports over the shop tables.

Every function takes DataFrames with one row per key for orders, customers,
products and categories (see `ShopTables.table`); order lines may still hold
re-delivered copies.  Lines are de-duplicated before they are joined to
orders: the de-duplication aggregates partially before its shuffle, so even a
line copied into a large share of all rows leaves each map task as one row,
whereas joining first would send every copy of it to the task of its order.

Scale notes.  Aggregations run partial-then-final, so a customer or product
holding a large share of rows reaches the shuffle as one row per map task.
Line-level work is joined to orders first (both hash-partitioned by order id;
adaptive execution splits an order holding an outsized share of lines) and
aggregated before any join with a hot dimension key.  Product categories are a fixed, tiny table and are
broadcast explicitly; other dimension joins are left to adaptive execution,
which broadcasts them when their runtime size is small and splits skewed
partitions otherwise.  Top-k reports end in Spark's distributed top-k
(`TakeOrderedAndProject`), never a full sort into one task.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.orders import is_valid_order, line_amount, normalized_status
from shoplens.functions.text import folded
from shoplens.operators.checkpoints import materialize
from shoplens.sources.schemas import MONEY_SUM


def _zero() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def valid_orders(orders: DataFrame) -> DataFrame:
    """Every order that is not cancelled, all columns, status unchanged."""
    return orders.filter(is_valid_order("status"))


def sales_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of valid orders, one per line id, with customer and line amount."""
    v = valid_orders(orders).select("order_id", "customer_id")
    return (
        lines.distinct()
        .join(v, "order_id")
        .select(
            "order_id",
            "line_id",
            "customer_id",
            "product_id",
            "quantity",
            line_amount().alias("amount"),
        )
    )


def _money_sum(c: Column | str) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def customer_revenue(orders: DataFrame) -> DataFrame:
    """Per customer id with a valid order: order count and revenue (null if all null)."""
    return valid_orders(orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), _money_sum("total_amount").alias("revenue")
    )


def delivered_orders(
    orders: DataFrame,
    customers: DataFrame,
    status: str = "delivered",
    min_amount: str | decimal.Decimal = "50.00",
) -> DataFrame:
    """Orders in one status above an amount, with the buyer's names, newest first."""
    picked = orders.filter(
        (normalized_status("status") == status.strip().lower())
        & (F.col("total_amount") > F.lit(decimal.Decimal(str(min_amount))))
    )
    names = customers.select("customer_id", "last_name", "first_name")
    return (
        picked.join(names, "customer_id")
        .select(
            "order_id",
            "customer_id",
            "last_name",
            "first_name",
            "order_date",
            "total_amount",
            "status",
        )
        .orderBy(F.desc("order_date"), "order_id")
    )


def top_customers(orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k existing customers with the highest revenue over valid orders."""
    people = customers.select("customer_id", "last_name", "first_name", "city")
    return (
        customer_revenue(orders)
        .join(people, "customer_id")
        .select("customer_id", "last_name", "first_name", "city", "order_count", "revenue")
        .orderBy(F.desc_nulls_last("revenue"), "customer_id")
        .limit(k)
    )


def rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """total / count rounded half away from zero, computed exactly in integers.

    A decimal average is rounded once to its own scale before any further
    rounding, which can move a value sitting just below a half; working on
    unscaled integers avoids that double rounding.
    """
    unit = 10**scale
    units = (total * unit).cast("long")
    two_c = 2 * count.cast("long")
    num = 2 * F.abs(units) + count.cast("long")
    q = ((num - F.pmod(num, two_c)) / two_c).cast("long")
    value = (F.signum(units).cast("long") * q).cast("decimal(20,0)") / unit
    return F.when(count > 0, value).cast(f"decimal(12,{scale})")


def repeat_customers(orders: DataFrame, customers: DataFrame, more_than: int = 3) -> DataFrame:
    """Customers with more than `more_than` valid orders: mean basket and revenue."""
    per = valid_orders(orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("_total"),
        F.count("total_amount").alias("_priced"),
    )
    names = customers.select("customer_id", "last_name", "first_name")
    return (
        per.filter(F.col("order_count") > more_than)
        .join(names, "customer_id")
        .select(
            "customer_id",
            "last_name",
            "first_name",
            "order_count",
            rounded_mean(F.col("_total"), F.col("_priced")).alias("avg_basket"),
            F.col("_total").cast(MONEY_SUM).alias("revenue"),
        )
        .orderBy(F.desc("avg_basket"), "customer_id")
    )


def city_spellings(customers: DataFrame) -> DataFrame:
    """Each stored city spelling and the name of its group under the shop collation.

    The collation is evaluated on distinct spellings only (a city vocabulary,
    not one value per customer); a group is named by its smallest spelling
    by code points, and a null city is a group of its own (named null).
    Everything downstream groups on that plain name, a binary string, so
    aggregations stay hash-based.
    """
    spellings = customers.select("city").distinct()
    groups = spellings.groupBy(folded("city").alias("_key")).agg(F.min("city").alias("city_group"))
    keyed = spellings.select("city", folded("city").alias("_k"))
    return keyed.join(groups, keyed["_k"].eqNullSafe(groups["_key"])).select("city", "city_group")


def with_city_group(customers: DataFrame) -> DataFrame:
    """customer_id and the name of its city group."""
    names = city_spellings(customers)
    people = customers.select("customer_id", "city")
    return people.join(names, people["city"].eqNullSafe(names["city"])).select(
        people["customer_id"], names["city_group"]
    )


def fold_cities(per_city: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace `city` in a table that is already summed per spelling by the name of its group.

    Few rows are left by then, so the join on some dozens of uneven city
    values never moves a row per customer.  Sum again by `city` afterwards.
    """
    names = city_spellings(customers).withColumnRenamed("city", "_spelling")
    joined = per_city.join(names, F.col("city").eqNullSafe(F.col("_spelling")))
    return joined.drop("city", "_spelling").withColumnRenamed("city_group", "city")


def product_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products whose category exists, with the category's name."""
    cats = categories.select("category_id", F.col("name").alias("category"))
    return products.join(cats, "category_id").select(
        "product_id", "name", "brand", "price", "category"
    )


def city_product_sales(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Units and revenue per city group and product over valid orders.

    Orders, far fewer than lines, are joined to their buyers' cities first, so that
    lines are summed per city and product where they meet their orders.  Products
    sharing a name stay apart (grouped by product id).
    """
    placed = valid_orders(orders).join(customers.select("customer_id", "city"), "customer_id")
    per_spelling = (
        lines.distinct()
        .join(placed.select("order_id", "city"), "order_id")
        .groupBy("city", "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue"))
    )
    by_city = (
        fold_cities(per_spelling, customers)
        .groupBy("city", "product_id")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    catalog = product_catalog(products, categories).select(
        "product_id", F.col("name").alias("product"), "category"
    )
    return (
        by_city.join(catalog, "product_id")
        .select(
            "city",
            "product_id",
            "product",
            "category",
            F.col("units").cast("long"),
            F.col("revenue").cast(MONEY_SUM),
        )
        .orderBy("city", F.desc("revenue"), "product_id")
    )


def above_average_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose revenue is strictly above the mean revenue of all buyers.

    The mean is over every buyer id, customer row or not.  "Above the mean"
    is tested exactly as revenue x buyers > total revenue, with both totals
    from one scalar subquery.  The per-buyer table is materialized once, so
    the threshold and the filter do not each re-read and re-shuffle orders.
    """
    per = materialize(customer_revenue(orders))
    stats = per.select(F.struct(F.sum("revenue").alias("total"), F.count("revenue").alias("n"))).scalar()
    total, buyers = stats["total"], stats["n"]
    people = customers.select("customer_id", "last_name", "first_name", "city")
    return (
        per.filter(F.col("revenue") * buyers > total)
        .join(people, "customer_id")
        .select("customer_id", "last_name", "first_name", "city", "revenue")
        .orderBy(F.desc("revenue"), "customer_id")
    )


def category_revenue(
    orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Units, revenue and distinct orders per category over valid orders.

    Lines get their category from the product join, are summed per (category,
    order) with partial aggregation, and then per category; the second step
    counts each order once per category without a distinct aggregate.
    """
    cats = categories.select("category_id", F.col("name").alias("category"))
    prod = products.select("product_id", "category_id")
    per_order_category = (
        sales_lines(orders, lines)
        .join(prod, "product_id")
        .groupBy("category_id", "order_id")
        .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
    )
    return (
        per_order_category.groupBy("category_id")
        .agg(
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.count(F.lit(1)).alias("order_count"),
        )
        .join(cats, "category_id")
        .select(
            "category_id",
            "category",
            F.col("units").cast("long"),
            F.col("revenue").cast(MONEY_SUM),
            "order_count",
        )
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Valid orders, revenue and distinct buyers per calendar month."""
    return (
        valid_orders(orders)
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.coalesce(_money_sum("total_amount"), _zero()).alias("revenue"),
            F.countDistinct("customer_id").alias("buyers"),
        )
    )


def status_breakdown(orders: DataFrame) -> DataFrame:
    """Order count and amount per normalised status."""
    return orders.groupBy(normalized_status("status").alias("status")).agg(
        F.count(F.lit(1)).alias("order_count"), _money_sum("total_amount").alias("amount")
    )


def product_sales_rank(
    orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 20
) -> DataFrame:
    """The k products with the highest revenue over valid orders, ranked 1..k."""
    per_product = sales_lines(orders, lines).groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("amount").alias("revenue")
    )
    top = (
        per_product.join(products.select("product_id", "name"), "product_id")
        .orderBy(F.desc("revenue"), "product_id")
        .limit(k)
    )
    # At most k rows remain, so numbering them in one task is bounded work.
    numbered = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("revenue"), "product_id"))
    )
    return numbered.select(
        F.col("rank").cast("int"),
        "product_id",
        "name",
        F.col("units").cast("long"),
        F.col("revenue").cast(MONEY_SUM),
    )


def customer_first_last_order(orders: DataFrame) -> DataFrame:
    """First and last valid order date, order count and active span per buyer."""
    return (
        valid_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.count(F.lit(1)).alias("order_count"),
        )
        .withColumn("active_days", F.datediff("last_order", "first_order"))
    )


def city_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, buyers and revenue per city group."""
    per = valid_orders(orders).groupBy("customer_id").agg(
        F.coalesce(_money_sum("total_amount"), _zero()).alias("revenue")
    )
    per_spelling = (
        customers.select("customer_id", "city")
        .join(per, "customer_id", "left")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("revenue").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return (
        fold_cities(per_spelling, customers)
        .groupBy("city")
        .agg(
            F.sum("customers").alias("customers"),
            F.sum("buyers").alias("buyers"),
            F.coalesce(_money_sum("revenue"), _zero()).alias("revenue"),
        )
    )


def cohort_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, orders and revenue per signup-month cohort and order month.

    Valid orders of existing customers; a cohort is the first day of the
    customer's signup month.  Orders are reduced per (customer, month)
    before the customer join, so a very active customer is one row per month
    there.
    """
    per_month = valid_orders(orders).groupBy(
        "customer_id", F.trunc("order_date", "month").alias("order_month")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    cohorts = customers.select("customer_id", F.trunc("signup_date", "month").alias("cohort"))
    return (
        per_month.join(cohorts, "customer_id")
        .groupBy("cohort", "order_month")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("orders").alias("order_count"),
            F.coalesce(_money_sum("revenue"), _zero()).alias("revenue"),
        )
    )


def brand_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, products sold and orders per brand as stored (null is a brand).

    Two aggregations over the same sales, joined on the (small) brand key:
    per product, then per brand, for units, revenue and products sold; and
    per (brand, order), then per brand, to count each order once per brand.
    Every step aggregates partially before its shuffle.
    """
    brands = products.select("product_id", "brand")
    sold = sales_lines(orders, lines).join(brands, "product_id")
    per_product = sold.groupBy("brand", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("amount").alias("revenue")
    )
    totals = per_product.groupBy("brand").agg(
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("product_count"),
    )
    order_counts = (
        sold.select("brand", "order_id")
        .distinct()
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    joined = totals.join(order_counts, totals["brand"].eqNullSafe(order_counts["brand"]))
    return joined.select(totals["brand"], "units", "revenue", "product_count", "order_count")


def basket_size_trend(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean lines, units and stored amount per valid order, per calendar month.

    Lines are counted per order first (an order without lines counts as
    zero lines and zero units), then orders are averaged per month.
    """
    per_order = sales_lines(orders, lines).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units")
    )
    valid = valid_orders(orders).select("order_id", "order_date", "total_amount")
    return (
        valid.join(per_order, "order_id", "left")
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.avg(F.coalesce("_lines", F.lit(0)).cast("double")).alias("avg_lines"),
            F.avg(F.coalesce("_units", F.lit(0)).cast("double")).alias("avg_units"),
            F.avg(F.col("total_amount").cast("double")).alias("avg_amount"),
        )
    )

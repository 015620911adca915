"""Report edge cases on small invented tables: strict bounds, nulls, ties and namesakes.

Names and amounts here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from shoplens.plans import reports
from shoplens.sources.schemas import CATEGORIES, CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS

D = dt.date


def customers(spark, rows):
    full = [(i, f"L{i}", f"F{i}", f"{i}@example.test", None, city, None, D(2020, 1, 1)) for i, city in rows]
    return spark.createDataFrame(full, CUSTOMERS)


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def test_delivered_orders_threshold_is_strict(spark):
    o = orders(spark, [
        (1, 1, D(2026, 1, 1), Decimal("50.00"), "delivered"),
        (2, 1, D(2026, 1, 2), Decimal("50.01"), " Delivered"),
        (3, 1, D(2026, 1, 3), None, "delivered"),
        (4, 9, D(2026, 1, 4), Decimal("99.00"), "delivered"),  # unknown customer
    ])
    got = [r["order_id"] for r in reports.delivered_orders(o, customers(spark, [(1, "Paris")])).collect()]
    assert got == [2]


def test_repeat_customers_exclude_exactly_three_and_round_half_away(spark):
    rows = [(i, 1, D(2026, 1, i), Decimal(v), "shipped") for i, v in enumerate(["10.00", "10.00", "10.01", "10.00"], 1)]
    rows += [(10 + i, 2, D(2026, 1, i + 1), Decimal("5.00"), "shipped") for i in range(3)]
    rows += [(20 + i, 3, D(2026, 1, i + 1), v, "shipped") for i, v in enumerate([None, Decimal("1.00"), Decimal("2.00"), None])]
    got = {r["customer_id"]: (r["order_count"], r["avg_basket"], r["revenue"])
           for r in reports.repeat_customers(orders(spark, rows), customers(spark, [(1, "A"), (2, "B"), (3, "C")])).collect()}
    assert got == {1: (4, Decimal("10.00"), Decimal("40.01")), 3: (4, Decimal("1.50"), Decimal("3.00"))}


def test_rounded_mean_half_away_from_zero(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("0.04"), 3)], "t decimal(10,2), n long")
    got = [r[0] for r in df.select(reports.rounded_mean(F.col("t"), F.col("n"))).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("0.01")]


def test_above_average_excludes_equal_and_counts_unknown_buyers(spark):
    o = orders(spark, [
        (1, 1, D(2026, 1, 1), Decimal("10.00"), "delivered"),
        (2, 2, D(2026, 1, 1), Decimal("20.00"), "delivered"),
        (3, 3, D(2026, 1, 1), Decimal("30.00"), "delivered"),  # buyer without a customer row
    ])
    got = [r["customer_id"] for r in reports.above_average_customers(o, customers(spark, [(1, "A"), (2, "B")])).collect()]
    assert got == []  # 20.00 equals the mean of 10, 20 and 30


def test_top_customers_null_revenue_last(spark):
    o = orders(spark, [
        (1, 1, D(2026, 1, 1), None, "delivered"),
        (2, 2, D(2026, 1, 1), Decimal("1.00"), "delivered"),
        (3, 3, D(2026, 1, 1), Decimal("1.00"), "delivered"),
    ])
    got = [r["customer_id"] for r in reports.top_customers(o, customers(spark, [(1, "A"), (2, "B"), (3, "C")]), k=3).collect()]
    assert got == [2, 3, 1]


def test_city_groups_fold_case_accents_and_trailing_spaces(spark):
    c = customers(spark, [(1, "Évry"), (2, "evry "), (3, "ÉVRY"), (4, "Paris"), (5, None)])
    o = orders(spark, [(i, i, D(2026, 1, 1), Decimal("1.00"), "delivered") for i in range(1, 6)])
    got = {r["city"]: (r["customers"], r["buyers"]) for r in reports.city_revenue(o, c).collect()}
    assert got == {"ÉVRY": (3, 3), "Paris": (1, 1), None: (1, 1)}


def test_namesake_products_stay_apart(spark):
    c = customers(spark, [(1, "Paris")])
    o = orders(spark, [(1, 1, D(2026, 1, 1), Decimal("3.00"), "delivered")])
    lines = spark.createDataFrame([(1, 1, 1, 1, Decimal("1.00")), (2, 1, 2, 0, Decimal("2.00"))], ORDER_LINES)
    products = spark.createDataFrame([(1, "Same", 1, Decimal("1.00"), 1, None), (2, "Same", 1, Decimal("2.00"), 1, None)], PRODUCTS)
    cats = spark.createDataFrame([(1, "Care", None)], CATEGORIES)
    got = sorted((r["product_id"], r["units"], r["revenue"]) for r in reports.city_product_sales(o, lines, c, products, cats).collect())
    assert got == [(1, 1, Decimal("1.00")), (2, 0, Decimal("0.00"))]

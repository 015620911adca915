"""Merging accounts, deleting free rows and customers' preferences, on made-up rows."""

import datetime as dt
from decimal import Decimal

from shoplens.plans.accounts import delete_unreferenced, merge_accounts
from shoplens.plans.preferences import customer_preferences
from shoplens.sources.schemas import CATEGORIES, ORDER_LINES, ORDERS, PRODUCTS

DAY = dt.date(2026, 5, 1)


def _people(spark, emails):
    return spark.createDataFrame(list(emails.items()), "customer_id long, email string")


def _orders(spark, buyers, status="shipped"):
    return spark.createDataFrame([(i, c, DAY, Decimal(5), status) for i, c in buyers.items()], ORDERS)


def test_orders_move_to_the_lowest_account(spark, scratch):
    people = _people(spark, {3: "Zoé@x", 5: "zoe@X ", 7: "ZOÉ@x", 8: None, 9: None, 10: "  ", 11: " ", 12: "a@x"})
    orders = _orders(spark, {1: 5, 2: 7, 3: 3, 4: 9, 5: 11, 6: 99, 7: 12})
    merged = merge_accounts(orders, people, f"{scratch}/a")
    got = {r["order_id"]: (r["customer_id"], r["account_id"]) for r in merged.collect()}
    assert got == {1: (3, 5), 2: (3, 7), 3: (3, 3), 4: (9, 9), 5: (11, 11), 6: (99, 99), 7: (12, 12)}
    pairs = spark.read.parquet(f"{scratch}/a/merged_accounts").collect()
    assert sorted((r["account_id"], r["customer_id"]) for r in pairs) == [(5, 3), (7, 3)]
    again = merge_accounts(merged.drop("account_id"), people, f"{scratch}/b")
    assert {r["order_id"]: r["customer_id"] for r in again.collect()} == {o: c for o, (c, _) in got.items()}


def test_only_free_rows_are_deleted(spark, scratch):
    tables = {
        "shop_customers": _people(spark, dict.fromkeys([1, 2, 3, 4, 5], "e")),
        "shop_orders": _orders(spark, {1: 1, 2: 1, 3: 2}),
        "rfm_snapshots": spark.createDataFrame([(1, 1), (2, 3)], "rfm_id long, customer_id long"),
    }
    requested = {"shop_customers": spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "customer_id long")}
    got = sorted(map(tuple, delete_unreferenced(tables, requested, scratch).collect()))
    assert got == [
        ("shop_customers", 1, False, ["rfm_snapshots", "shop_orders"], 3),
        ("shop_customers", 2, False, ["shop_orders"], 1),
        ("shop_customers", 3, False, ["rfm_snapshots"], 1),
        ("shop_customers", 4, True, [], 0),
    ]
    left = spark.read.parquet(f"{scratch}/shop_customers").collect()
    assert sorted(r["customer_id"] for r in left) == [1, 2, 3, 5]


def test_preferences_by_spend_and_ties(spark):
    categories = spark.createDataFrame([(1, "Skin", None), (2, "Hair", None)], CATEGORIES)
    products = spark.createDataFrame(
        [(10, "a", 1, Decimal(1), 1, "LUMO "), (11, "b", 2, Decimal(1), 1, "Lumo"), (12, "c", 2, Decimal(1), 1, None),
         (13, "d", 1, Decimal(1), 1, "Aqua"), (14, "e", 9, Decimal(1), 1, "Aqua")], PRODUCTS)
    orders = _orders(spark, {1: 1, 2: 2, 3: 3, 4: 99})
    lines = spark.createDataFrame(
        [(i, o, p, 1, Decimal(amount)) for i, (o, p, amount) in enumerate(
            [(1, 10, 3), (1, 11, 3), (1, 13, 5), (1, 14, 90), (2, 12, 4), (3, 10, 2), (3, 13, 2), (3, 12, 4), (4, 10, 1)]
        )], ORDER_LINES)
    got = sorted(map(tuple, customer_preferences(
        _people(spark, {1: "x", 2: "y", 3: "z"}), orders, lines, products, categories).collect()))
    assert got == [
        (1, 1, "Skin", Decimal("8.00"), "LUMO ", Decimal("6.00")),
        (2, 2, "Hair", Decimal("4.00"), None, None),
        (3, 1, "Skin", Decimal("4.00"), "Aqua", Decimal("2.00")),
    ]

"""Importing batches of customers and orders; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators.batches import read_batches, write_batch
from shoplens.plans.imports import import_customers, import_orders
from shoplens.sources.schemas import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS

DAY = dt.date(2026, 6, 2)


def _price(text):
    return None if text is None else Decimal(text)


def _orders(spark, rows):
    return spark.createDataFrame([(i, c, DAY, _price(t), s) for i, c, t, s in rows], ORDERS)


def _lines(spark, rows):
    return spark.createDataFrame([(*r[:4], _price(r[4])) for r in rows], ORDER_LINES)


def _customers(spark, rows):
    return spark.createDataFrame([(i, "Doe", n, e, None, c, None, DAY) for i, n, e, c in rows], CUSTOMERS)


def _table(spark, path, schema):
    return sorted((tuple(r) for r in read_batches(spark, path, schema).collect()), key=repr)


def test_orders_continue_the_stored_keys(spark, scratch):
    write_batch(_orders(spark, [(40, 1, "5.00", "shipped")]), f"{scratch}/shop_orders")
    write_batch(_lines(spark, [(70, 40, 1, 1, "5.00")]), f"{scratch}/order_lines")
    people = _customers(spark, [(1, "A", "a@x", "Lyon")])
    products = spark.createDataFrame([(1, "Soap", 1, Decimal("2.00"), 3, None)], PRODUCTS)
    orders = _orders(spark, [
        (3, 1, "0.00", " Delivered"), (5, 9, "1.00", "pending"), (9, 1, "7.00", "pending"),
        (10, 1, None, "pending"), (11, 1, "-1.00", "pending"), (12, 1, "1.00", "returned"),
        (13, None, "1.00", None),
    ])
    lines = _lines(spark, [
        (8, 9, 1, 2, "1.50"), (4, 9, 1, 1, "0.00"), (5, 9, 2, 1, "1.00"), (6, 9, 1, 0, "1.00"),
        (7, 9, 1, 1, "-1.00"), (9, 5, 1, 1, "1.00"),
    ])

    def run():
        return import_orders(scratch, "june", orders, lines, people, products)

    got = sorted(map(tuple, run().collect()))
    none = (None, None, None)
    assert got == [
        (3, 41, 0, Decimal("0.00")), (5, *none), (9, 42, 2, Decimal("3.00")),
        (10, *none), (11, *none), (12, *none), (13, *none),
    ]
    stored = _table(spark, f"{scratch}/shop_orders", ORDERS)
    assert [(r[0], str(r[3]), r[4], r[5]) for r in stored] == [
        (40, "5.00", "shipped", "initial"), (41, "0.00", "delivered", "june"), (42, "3.00", "pending", "june")]
    stored_lines = _table(spark, f"{scratch}/order_lines", ORDER_LINES)
    assert [r[:4] for r in stored_lines] == [(70, 40, 1, 1), (71, 42, 1, 1), (72, 42, 1, 2)]
    reasons = spark.read.parquet(f"{scratch}/refused_orders").select("order_id", F.array_join("reasons", " "))
    assert dict(map(tuple, reasons.collect())) == {
        5: "unknown_customer", 10: "missing_total", 11: "negative_total", 12: "unknown_status",
        13: "unknown_customer unknown_status"}
    reasons = spark.read.parquet(f"{scratch}/refused_lines").select("line_id", F.array_join("reasons", " "))
    assert dict(map(tuple, reasons.collect())) == {
        5: "unknown_product", 6: "no_quantity", 7: "no_price", 9: "refused_order"}

    assert sorted(map(tuple, run().collect())) == got
    assert _table(spark, f"{scratch}/shop_orders", ORDERS) == stored
    later = import_orders(scratch, "july", orders.where("order_id = 3"), lines.limit(0), people, products)
    assert later.first()["order_id"] == 43


def test_a_stopped_order_import_is_finished(spark, scratch):
    people = _customers(spark, [(1, "A", "a@x", "Lyon")])
    products = spark.createDataFrame([(1, "Soap", 1, Decimal("2.00"), 3, None)], PRODUCTS)
    orders = _orders(spark, [(5, 1, "1.00", "pending")])
    # The first run got as far as the order table.
    write_batch(_orders(spark, [(1, 1, "1.00", "pending")]), f"{scratch}/shop_orders", "june")
    got = import_orders(scratch, "june", orders, _lines(spark, [(1, 5, 1, 1, "2.00")]), people, products)
    assert [tuple(r) for r in got.collect()] == [(5, 1, 1, Decimal("2.00"))]
    assert [r[0] for r in _table(spark, f"{scratch}/shop_orders", ORDERS)] == [1]


def test_first_sound_row_gets_a_free_email(spark, scratch):
    write_batch(_customers(spark, [(7, "A", "Zoé@x ", "Lyon"), (8, "B", None, "Lyon")]), f"{scratch}/shop_customers")
    arriving = _customers(spark, [
        (1, "C", "ZOÉ@X", "Lyon"),  # taken by a stored customer
        (2, "D" * 51, "new@x", "Lyon"),  # too long, so it does not take the address
        (3, "E", "NEW@x", None),
        (4, "F", "New@x  ", "Lyon"),
        (5, "G", "new@X", "Lyon"),
        (6, "H", None, "Lyon"),
        (9, "I", "other@x", "Nice"),
    ])
    expected = [(1, None, "email_taken"), (2, None, "too_long"), (3, None, "missing"), (4, 9, None),
                (5, None, "email_taken"), (6, None, "missing"), (9, 10, None)]
    for parts in (1, 5):
        store = f"{scratch}/{parts}"
        write_batch(read_batches(spark, f"{scratch}/shop_customers", CUSTOMERS).drop("batch"), f"{store}/shop_customers")
        assert sorted(map(tuple, import_customers(store, "2026", arriving.repartition(parts)).collect())) == expected
        assert sorted(map(tuple, import_customers(store, "2026", arriving).collect())) == expected
        stored = _table(spark, f"{store}/shop_customers", CUSTOMERS)
        assert sorted((r[0], r[3]) for r in stored) == [(7, "Zoé@x "), (8, None), (9, "New@x  "), (10, "other@x")]
    assert spark.read.parquet(f"{store}/refused_customers").count() == 5

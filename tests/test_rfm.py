"""RFM scoring on small invented order tables, including odd rows."""

import datetime as dt
from decimal import Decimal

from shoplens.plans import rfm
from shoplens.sources.schemas import CUSTOMERS, ORDERS

D = dt.date


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS).distinct()


def customers(spark, ids):
    rows = [(i, f"Last{i}", f"First{i}", f"c{i}@example.test", None, "Paris", None, D(2020, 1, 1)) for i in ids]
    return spark.createDataFrame(rows, CUSTOMERS)


def test_cancelled_only_buyers_are_absent_and_copies_count_once(spark):
    rows = [
        (1, 10, D(2026, 6, 1), Decimal("10.00"), "delivered"),
        (1, 10, D(2026, 6, 1), Decimal("10.00"), "delivered"),  # re-delivered copy
        (2, 10, D(2026, 6, 20), None, " Shipped"),
        (3, 11, D(2026, 6, 2), Decimal("99.00"), "Cancelled "),
        (4, 12, D(2026, 7, 5), Decimal("5.00"), "returned"),  # unknown status still counts
    ]
    got = {r["customer_id"]: r for r in rfm.rfm_quantile(orders(spark, rows), "2026-07-01").collect()}
    assert set(got) == {10, 12}
    assert (got[10]["recency"], got[10]["frequency"], got[10]["monetary"]) == (11, 2, Decimal("10.00"))
    assert got[12]["recency"] == -4  # an order after the snapshot date
    assert got[10]["snapshot_date"] == D(2026, 7, 1)


def test_single_buyer_scores(spark):
    rows = [(1, 5, D(2026, 1, 1), Decimal("1.00"), "pending")]
    q = rfm.rfm_quantile(orders(spark, rows), "2026-07-01").collect()[0]
    assert (q["r_score"], q["f_score"], q["m_score"], q["segment"]) == (1, 1, 1, "Inactifs")
    t = rfm.rfm_ntile(orders(spark, rows), customers(spark, [5]), "2026-07-01").collect()[0]
    assert (t["r_score"], t["f_score"], t["m_score"], t["segment"]) == (5, 1, 1, "Potentiels")


def test_ties_follow_customer_id(spark):
    rows = [(i, 100 + i, D(2026, 6, 1), Decimal("10.00"), "delivered") for i in range(10)]
    got = rfm.rfm_quantile(orders(spark, rows), "2026-07-01").orderBy("customer_id").collect()
    assert [r["m_score"] for r in got] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert [r["r_score"] for r in got] == [5, 5, 4, 4, 3, 3, 2, 2, 1, 1]


def test_no_buyers_gives_no_rows(spark):
    rows = [(1, 1, D(2026, 1, 1), Decimal("1.00"), "cancelled")]
    assert rfm.rfm_quantile(orders(spark, rows), "2026-07-01").count() == 0
    assert rfm.rfm_quantile(spark.createDataFrame([], ORDERS), "2026-07-01").count() == 0


def test_base_keeps_customers_without_orders(spark):
    rows = [(1, 1, D(2026, 6, 1), Decimal("3.00"), "delivered"), (2, 99, D(2026, 6, 1), Decimal("3.00"), "delivered")]
    got = {r["customer_id"]: r for r in rfm.rfm_base(orders(spark, rows), customers(spark, [1, 2]), "2026-07-01").collect()}
    assert set(got) == {1, 2}
    assert (got[2]["recency"], got[2]["frequency"], got[2]["monetary"]) == (None, 0, Decimal("0.00"))


def test_view_excludes_unknown_customers_before_ranking(spark):
    rows = [(i, i, D(2026, 6, i + 1), Decimal(i), "delivered") for i in range(1, 7)]
    view = rfm.rfm_ntile(orders(spark, rows), customers(spark, [1, 2, 3, 4, 5]), "2026-07-01")
    assert sorted(r["customer_id"] for r in view.collect()) == [1, 2, 3, 4, 5]
    assert sorted(r["m_score"] for r in view.collect()) == [1, 2, 3, 4, 5]


def test_surrogate_keys_continue_stored_keys(spark):
    scores = spark.createDataFrame([(30,), (10,), (20,)], "customer_id long")
    stored = spark.createDataFrame([(7,), (41,)], "rfm_id long")
    got = {r["customer_id"]: r["rfm_id"] for r in rfm.surrogate_keys(scores, stored).collect()}
    assert got == {10: 42, 20: 43, 30: 44}
    empty = spark.createDataFrame([], "rfm_id long")
    assert sorted(r["rfm_id"] for r in rfm.surrogate_keys(scores, empty).collect()) == [1, 2, 3]

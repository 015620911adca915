"""City reports name a group by its smallest spelling among all customers, buyers or not."""

import datetime as dt
from decimal import Decimal

from shoplens.plans.reports import city_product_sales, city_revenue
from shoplens.plans.rfm import segment_city_mix


def test_spellings_of_a_city_are_added_up(spark):
    # Customer 1 buys nothing, but gives the group its name.
    people = [(1, "Lyon"), (2, "lyon"), (3, "lyon "), (4, None), (5, None), (6, "Nice")]
    customers = spark.createDataFrame(people, "customer_id long, city string")
    orders = spark.createDataFrame(
        [(i, c, dt.date(2026, 1, i), Decimal(10 * i), "delivered") for i, c in enumerate([2, 3, 3, 4], 1)],
        "order_id long, customer_id long, order_date date, total_amount decimal(10,2), status string",
    )
    got = {tuple(r) for r in city_revenue(orders, customers).collect()}
    assert got == {("Lyon", 3, 2, Decimal(60)), (None, 2, 1, Decimal(40)), ("Nice", 1, 0, Decimal(0))}

    lines = spark.createDataFrame(
        [(i, i, 7, i, Decimal(2)) for i in range(1, 5)],
        "line_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)",
    )
    products = spark.createDataFrame(
        [(7, "Tea", "b", Decimal(2), 1)], "product_id long, name string, brand string, price decimal(10,2), category_id long"
    )
    categories = spark.createDataFrame([(1, "Drinks")], "category_id long, name string")
    sold = city_product_sales(orders, lines, customers, products, categories).collect()
    assert [(r.city, r.units, r.revenue) for r in sold] == [(None, 4, Decimal(8)), ("Lyon", 6, Decimal(12))]

    scores = spark.createDataFrame([(2, "A"), (3, "A"), (4, "A"), (6, "B"), (9, "B")], "customer_id long, segment string")
    mix = {tuple(r) for r in segment_city_mix(scores, customers).collect()}
    assert mix == {("Lyon", "A", 2), (None, "A", 1), ("Nice", "B", 1)}

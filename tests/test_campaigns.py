"""Control groups, anonymised customers and amounts too large to store; all rows are made up."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from shoplens.plans.campaigns import anonymise_customers, control_group


def test_control_group_is_a_tenth_of_each_segment(spark):
    segments = {i: "large" if i < 137 else "small" if i < 146 else "ten" for i in range(156)}
    rows = list(segments.items())

    def left_out(given, seed):
        scores = spark.createDataFrame(given, "customer_id long, segment string")
        got = control_group(scores, seed).collect()
        assert {r["customer_id"]: r["segment"] for r in got} == segments and len(got) == len(rows)
        return {r["customer_id"] for r in got if r["control"]}

    first = left_out(rows, 1)
    assert Counter(segments[c] for c in first) == {"large": 13, "ten": 1}
    assert left_out(rows[::-1], 1) == first
    other = left_out(rows, 2)
    assert other != first and len(other) == len(first)


def test_anonymising_twice_changes_nothing(spark, scratch):
    old, new = dt.date(2020, 1, 1), dt.date(2024, 1, 1)
    people = [(i, "Doe", "Jo", mail, "1", "Lyon", "69001", day)
              for i, mail, day in [(1, "a@b.c", old), (2, None, old), (3, "d@b.c", new), (4, "e@b.c", old)]]
    customers = spark.createDataFrame(
        people, "customer_id long, last_name string, first_name string, email string, phone string, city string, "
        "postal_code string, signup_date date")
    orders = spark.createDataFrame([(1, old), (4, new), (4, new)], "customer_id long, order_date date")
    once = anonymise_customers(customers, orders, "2023-07-01", f"{scratch}/once")
    rows = sorted(map(tuple, once.collect()))
    hidden = [(i, "anonymous", "anonymous", f"{i}@anonymous.invalid", None, "Lyon", None, old, True) for i in (1, 2)]
    assert rows == [*hidden, (*people[2], False), (*people[3], False)]
    again = anonymise_customers(once, orders, "2023-07-01", f"{scratch}/again")
    assert sorted(map(tuple, again.collect())) == rows

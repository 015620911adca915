"""The score history against scoring each date on its own; orders are made up."""

import datetime as dt
import random
from decimal import Decimal

from shoplens.plans.history import backfill_history, month_starts, score_history
from shoplens.plans.rfm import SCORE_COLUMNS, rfm_quantile
from shoplens.sources.schemas import ORDERS

D = dt.date


def _orders(spark):
    rng = random.Random(6)
    rows = [
        (i, rng.choice([1, 1, 2, 3, 4, 5, 6, 7, None]), D(2025, 12, 20) + dt.timedelta(rng.randrange(120)),
         rng.choice([None, Decimal(rng.randrange(1, 90))]), rng.choice(["shipped", "pending", " Cancelled"]))
        for i in range(80)
    ]
    return spark.createDataFrame(rows, ORDERS)


def test_month_starts():
    assert month_starts("2025-12-01", "2026-02-01") == [D(2025, 12, 1), D(2026, 1, 1), D(2026, 2, 1)]


def test_each_date_equals_its_own_scoring(spark):
    orders, dates = _orders(spark), [D(2025, 12, 1), D(2026, 1, 1), D(2026, 1, 15), D(2026, 4, 1), D(2027, 1, 1)]
    got = sorted(
        (tuple(r) for r in score_history(orders, dates).select("snapshot_date", *SCORE_COLUMNS).collect()), key=repr
    )
    expected = []
    for day in dates:
        alone = rfm_quantile(orders.where(f"order_date < '{day}'"), day).select("snapshot_date", *SCORE_COLUMNS)
        expected += [tuple(r) for r in alone.collect()]
    assert got == sorted(expected, key=repr)
    assert {r[0] for r in got} == set(dates[1:])


def test_backfill_replaces_only_its_dates(spark, scratch):
    orders, table = _orders(spark), f"{scratch}/history"
    first = backfill_history(orders, [D(2026, 1, 1), D(2026, 2, 1)], table).collect()
    again = backfill_history(orders, [D(2026, 2, 1)], table).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, first))
    assert len({(r["customer_id"], r["snapshot_date"]) for r in again}) == len(again)

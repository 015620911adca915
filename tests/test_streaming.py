"""Streaming jobs: results equal the batch answer and survive a restart without double counting."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.plans import rfm
from shoplens.sources.schemas import CUSTOMERS, ORDERS
from shoplens.streaming.orders import OrderQuarantine, StreamingDailyRevenue, StreamingMeasures, StreamingScores

D = dt.date

BATCH_1 = [
    (1, 10, D(2026, 6, 1), Decimal("10.00"), "delivered"),
    (2, 10, D(2026, 6, 3), Decimal("5.00"), "shipped"),
    (3, 11, D(2026, 6, 2), None, "pending"),
]
BATCH_2 = [
    (2, 10, D(2026, 6, 3), Decimal("5.00"), "shipped"),  # repeated row in a later batch
    (4, 12, D(2024, 1, 1), Decimal("7.00"), "Delivered "),  # late row, years old
    (5, 10, D(2026, 6, 4), Decimal("1.00"), "cancelled"),
    (6, 13, D(2026, 6, 4), Decimal("-2.00"), "on_hold"),
]


def drop(spark, rows, folder):
    spark.createDataFrame(rows, ORDERS).coalesce(1).write.mode("append").parquet(folder)


def test_measures_restart_without_double_counting(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    drop(spark, BATCH_1, src)
    job = StreamingMeasures(spark, src, out, ck, files_per_batch=1)
    job.run()
    drop(spark, BATCH_2, src)
    StreamingMeasures(spark, src, out, ck, files_per_batch=1).run()  # a restart on the same checkpoint
    got = {r["customer_id"]: (r["last_order_date"], r["frequency"], r["monetary"]) for r in job.table().collect()}
    assert got == {
        10: (D(2026, 6, 3), 2, Decimal("15.00")),
        11: (D(2026, 6, 2), 1, Decimal("0.00")),
        12: (D(2024, 1, 1), 1, Decimal("7.00")),
        13: (D(2026, 6, 4), 1, Decimal("-2.00")),
    }


def test_daily_revenue_includes_late_rows(spark, scratch):
    src = f"{scratch}/in"
    drop(spark, BATCH_1, src)
    drop(spark, BATCH_2, src)
    job = StreamingDailyRevenue(spark, src, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
    job.run()
    got = {r["order_date"]: (r["order_count"], r["revenue"]) for r in job.table().collect()}
    assert got[D(2024, 1, 1)] == (1, Decimal("7.00"))
    assert got[D(2026, 6, 3)] == (1, Decimal("5.00"))
    assert got[D(2026, 6, 2)] == (1, Decimal("0.00"))


def test_quarantine_once_per_order_and_reason(spark, scratch):
    src = f"{scratch}/in"
    drop(spark, BATCH_1, src)
    customers = spark.createDataFrame(
        [(i, "L", "F", f"{i}@example.test", None, "X", None, D(2020, 1, 1)) for i in (10, 11)], CUSTOMERS)
    job = OrderQuarantine(spark, src, customers, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
    job.run()
    drop(spark, BATCH_2, src)
    OrderQuarantine(spark, src, customers, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1).run()
    bad = sorted(tuple(r) for r in job.quarantine().collect())
    assert bad == [(3, "null_total"), (4, "unknown_customer"), (6, "negative_total"),
                   (6, "unknown_customer"), (6, "unknown_status")]
    assert sorted(r["order_id"] for r in job.clean().collect()) == [1, 2, 5]


def test_quarantine_looks_up_customers_once(spark, scratch):
    drop(spark, BATCH_1, f"{scratch}/in")
    drop(spark, BATCH_2, f"{scratch}/in")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    customers = spark.range(10, 12, numPartitions=1).toDF("customer_id").mapInArrow(counted, "customer_id long")
    job = OrderQuarantine(spark, f"{scratch}/in", customers, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
    job.run()
    assert read.value == 2
    assert sorted(r["order_id"] for r in job.clean().collect()) == [1, 2, 5]


def test_streaming_scores_equal_batch_scores(spark, scratch):
    src = f"{scratch}/in"
    drop(spark, BATCH_1, src)
    drop(spark, BATCH_2, src)
    job = StreamingScores(spark, src, f"{scratch}/out", f"{scratch}/ck", "2026-07-01", files_per_batch=1)
    job.run()
    batch = rfm.rfm_quantile(spark.createDataFrame(BATCH_1 + BATCH_2, ORDERS).distinct(), "2026-07-01")
    assert sorted(tuple(r) for r in job.table().collect()) == sorted(tuple(r) for r in batch.collect())
    assert job.table().select(F.count("*")).collect()[0][0] == 4

"""The reorder forecast: its error, and that it knows nothing of later orders."""

from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans.forecast import reorder_forecast
from shoplens.sources.schemas import ORDERS
from shoplens.sources.tables import ShopTables


def test_error_is_well_below_that_of_a_constant(spark, data_root):
    got = jobs.reorder_forecast(spark, str(data_root / "sf0.01"))
    again = F.col("reordered").cast("double")
    share, error = got.agg(F.avg(again), F.avg((F.col("probability") - again) ** 2)).first()
    assert error <= 0.85 * share * (1 - share)


def test_later_orders_change_no_probability(spark, data_root):
    orders = ShopTables(spark, str(data_root / "sf0.001")).orders
    full = reorder_forecast(orders, "2026-04-01")
    early = reorder_forecast(orders.where("order_date < '2026-04-01'").repartition(3), "2026-04-01")
    assert dict(full.select("customer_id", "probability").collect()) == dict(
        early.select("customer_id", "probability").collect()
    )
    assert early.where("reordered").isEmpty()
    assert not full.where("reordered").isEmpty()


def test_tables_without_anything_to_learn(spark):
    assert reorder_forecast(spark.createDataFrame([], ORDERS), "2026-04-01").collect() == []

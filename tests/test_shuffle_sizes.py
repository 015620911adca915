"""Tasks stay bounded as tables grow."""

import re

from plans import plan_text
from shoplens import jobs
from shoplens.session import PARTITION_BYTES, shuffle_partitions, size_shuffles


def test_partitions_grow_with_the_tables(spark):
    session = spark.newSession()
    size_shuffles(session, 500 * PARTITION_BYTES)
    assert shuffle_partitions(session) == 500
    size_shuffles(session, PARTITION_BYTES)
    assert shuffle_partitions(session) == 500


def test_a_chosen_partition_size_stays(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "5m")
    size_shuffles(session, 0)
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "5m"
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(PARTITION_BYTES)


def test_reading_tasks_hold_no_customers(spark, data_root):
    people = jobs._people(jobs._tables(spark, str(data_root / "sf0.001")), "last_name", "first_name", "email", "city")
    tree = plan_text(people, mode="")
    assert tree.rfind("HashAggregate") < tree.rfind("Exchange")


def test_city_sales_are_summed_where_lines_meet_their_orders(spark, data_root):
    tree = plan_text(jobs.city_product_sales(spark, str(data_root / "sf0.001")), mode="")
    assert not re.search(r"Exchange hashpartitioning\(customer_id#\d+L, product_id", tree)


def test_preferences_deal_no_names(spark, data_root):
    tree = plan_text(jobs.customer_preferences(spark, str(data_root / "sf0.001")), mode="")
    assert not re.search(r"Exchange hashpartitioning\(customer_id[^)]*(category#|brand_name)", tree)

"""Jobs over the bucketed catalog copy give the same rows, and order-line joins need no shuffle."""

import os
import uuid

import pytest

from oracle import normalized_rows, same_rows, spark_rows
from plans import plan_text
from shoplens import jobs
from shoplens.sources.tables import write_bucketed_copy

NAMES = ["order_totals", "product_sales_rank", "category_revenue", "rfm_quantile", "segment_trend",
         "total_mismatch_audit", "city_product_sales"]


@pytest.fixture(scope="module")
def catalog(spark, data_root, tmp_path_factory):
    database = f"shop_{uuid.uuid4().hex[:8]}"
    target = str(tmp_path_factory.mktemp("bucketed"))
    write_bucketed_copy(spark, str(data_root / "odd"), os.path.join(target, "tables"), database, 4)
    return f"catalog:{database}"


@pytest.mark.parametrize("name", NAMES)
def test_same_rows(spark, data_root, catalog, name):
    by_path = normalized_rows(spark_rows(getattr(jobs, name)(spark, str(data_root / "odd"))))
    by_catalog = normalized_rows(spark_rows(getattr(jobs, name)(spark, catalog)))
    assert same_rows(by_path, by_catalog)


def test_order_line_join_without_shuffle(spark, catalog):
    tree = plan_text(jobs.order_totals(spark, catalog), mode="")
    assert "Exchange hashpartitioning" not in tree

"""Plan shapes that matter at scale."""

from plans import plan_text
from shoplens import jobs


def test_scoring_has_no_python_and_ranks_by_range(spark, data_root):
    text = plan_text(jobs.rfm_quantile(spark, str(data_root / "sf0.001")))
    assert "Python" not in text
    assert "BroadcastHashJoin" in text


def test_reports_read_only_needed_columns(spark, data_root):
    text = plan_text(jobs.top_customers(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,total_amount:decimal(10,2),status:string>" in text
    assert "ReadSchema: struct<customer_id:bigint,last_name:string,first_name:string,city:string>" in text
    assert "TakeOrderedAndProject" in text


def test_valid_order_filter_runs_before_the_shuffle(spark, data_root):
    tree = plan_text(jobs.monthly_revenue(spark, str(data_root / "sf0.001")), mode="")
    assert tree.rfind("cancelled") > tree.rfind("Exchange")

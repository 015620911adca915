"""The command-line runner and the relational score-load statement."""

from shoplens.__main__ import job_names, main
from shoplens.sources.jdbc import score_upsert_statement


def test_every_job_is_runnable_by_name():
    names = job_names()
    assert {"rfm_quantile", "top_customers", "daily_run", "constraint_audit"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_cli_writes_a_job_result(spark, data_root, scratch):
    out = f"{scratch}/top"
    main(["top_customers", str(data_root / "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == 10


def test_cli_passes_job_parameters(spark, data_root, scratch):
    out = f"{scratch}/status"
    main(["delivered_orders", str(data_root / "sf0.001"), "--param", "status=shipped",
          "--param", "min_amount=100.00", "--output", out])
    rows = spark.read.parquet(out).collect()
    assert rows and all(r["status"].strip().lower() == "shipped" for r in rows)
    assert all(r["total_amount"] > 100 for r in rows)


def test_upsert_statement_updates_measures_and_keeps_keys():
    sql = score_upsert_statement("rfm_results", "rfm_results_staging")
    assert sql.startswith("INSERT INTO rfm_results (customer_id, snapshot_date, recency")
    assert "FROM rfm_results_staging ON DUPLICATE KEY UPDATE recency = VALUES(recency)" in sql
    assert "customer_id = VALUES" not in sql and "snapshot_date = VALUES" not in sql


def test_command_line_lists():
    from shoplens.__main__ import job_parameters

    items = ["segments=Champions,Loyaux", "recency_range=0,180"]
    assert job_parameters("filtered_scores", items) == {"segments": ["Champions", "Loyaux"], "recency_range": [0, 180]}
    assert job_parameters("filtered_scores", ["segments=Champions"]) == {"segments": ["Champions"]}

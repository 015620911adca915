"""The whole daily run over the smallest tables: counts reported and the score table loaded."""

import os

from shoplens import jobs


def test_daily_run_reports_and_loads(spark, data_root, scratch):
    base = str(data_root / "sf0.001")
    table = os.path.join(scratch, "rfm_results")
    row = jobs.daily_run(spark, base, table, "2026-07-01", enrich=True, out_dir=os.path.join(scratch, "out")).collect()[0]
    expected = jobs.run_summary(spark, base).collect()[0]
    assert tuple(row) == tuple(expected)
    assert spark.read.parquet(table).count() == row["scored_count"]
    again = jobs.daily_run(spark, base, table, "2026-07-01", enrich=False).collect()[0]
    assert again["graded_count"] is None and again["scored_count"] == row["scored_count"]
    assert spark.read.parquet(table).count() == row["scored_count"]

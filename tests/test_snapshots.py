"""Dated score snapshots: tolerant read and the upsert on (customer_id, snapshot_date)."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from shoplens.plans.snapshots import ScoreTable, read_scores
from shoplens.sources.schemas import SCORES

D = dt.date
BATCH_SCHEMA = ("customer_id long, snapshot_date date, recency int, frequency int, monetary decimal(18,2), "
                "r_score int, f_score int, m_score int, rfm_score int, segment string")


def stored_rows():
    return [
        (1, 10, D(2026, 5, 1), 30, 2, Decimal("20.00"), 3, 2, 2, 7, "Potentiels"),
        (2, 11, D(2026, 5, 1), 60, 1, Decimal("5.00"), 2, 1, 1, 4, "Inactifs"),
        (3, 10, D(2026, 6, 1), 10, 3, Decimal("30.00"), 4, 3, 3, 10, "Loyaux"),
        (4, 12, D(2026, 6, 1), 90, 1, Decimal("1.00"), 1, 1, 1, 3, "Inactifs"),
    ]


def make_table(spark, path):
    spark.createDataFrame(stored_rows(), SCORES).write.partitionBy("snapshot_date").parquet(path)
    return ScoreTable(spark, path)


def test_missing_table_reads_empty_with_columns(spark, scratch):
    df = read_scores(spark, os.path.join(scratch, "absent"))
    assert df.count() == 0
    assert df.schema == SCORES


def test_unreadable_table_is_an_error(spark, scratch):
    path = os.path.join(scratch, "broken")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        read_scores(spark, path).collect()


def test_upsert_updates_appends_and_keeps(spark, scratch):
    table = make_table(spark, os.path.join(scratch, "scores"))
    batch = spark.createDataFrame(
        [
            (10, D(2026, 6, 1), 1, 4, Decimal("40.00"), 5, 4, 4, 13, "Champions"),  # update
            (13, D(2026, 6, 1), 2, 1, Decimal("2.00"), 5, 1, 1, 7, "Potentiels"),  # new
        ],
        BATCH_SCHEMA,
    )
    after = {(r["customer_id"], r["snapshot_date"]): r for r in table.upsert(batch).collect()}
    assert len(after) == 5
    updated = after[(10, D(2026, 6, 1))]
    assert (updated["rfm_id"], updated["rfm_score"], updated["segment"]) == (3, 13, "Champions")
    assert after[(13, D(2026, 6, 1))]["rfm_id"] == 5
    assert after[(12, D(2026, 6, 1))]["rfm_id"] == 4  # absent from the batch: kept
    assert after[(10, D(2026, 5, 1))]["segment"] == "Potentiels"  # other date untouched
    again = {(r["customer_id"], r["snapshot_date"]): tuple(r) for r in table.upsert(batch).collect()}
    assert again == {k: tuple(v) for k, v in after.items()}


def test_upsert_rewrites_only_touched_dates(spark, scratch):
    path = os.path.join(scratch, "scores")
    table = make_table(spark, path)
    untouched = os.path.join(path, "snapshot_date=2026-05-01")
    before = sorted(os.listdir(untouched))
    batch = spark.createDataFrame([(20, D(2026, 6, 1), 1, 1, Decimal("1.00"), 5, 1, 1, 7, "Potentiels")], BATCH_SCHEMA)
    table.upsert(batch)
    assert sorted(os.listdir(untouched)) == before


def test_first_load_creates_the_table(spark, scratch):
    table = ScoreTable(spark, os.path.join(scratch, "new"))
    batch = spark.createDataFrame([(20, D(2026, 6, 1), 1, 1, Decimal("1.00"), 5, 1, 1, 7, "Potentiels")], BATCH_SCHEMA)
    rows = table.upsert(batch).collect()
    assert [(r["rfm_id"], r["customer_id"]) for r in rows] == [(1, 20)]


def test_a_stopped_merge_is_finished_by_the_next_one(spark, scratch, monkeypatch):
    """The first merge stops after the old partition is gone and before the new one is written."""
    path = os.path.join(scratch, "scores")
    table = make_table(spark, path)
    june = [(10, D(2026, 6, 1), 1, 4, Decimal("40.00"), 5, 4, 4, 13, "Champions")]

    def stop(self, staging):
        for name in os.listdir(f"{path}/snapshot_date=2026-06-01"):
            os.remove(f"{path}/snapshot_date=2026-06-01/{name}")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(ScoreTable, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.upsert(spark.createDataFrame(june, BATCH_SCHEMA))
    may = [(30, D(2026, 5, 1), 9, 1, Decimal("4.00"), 5, 1, 1, 7, "Potentiels")]
    after = {(r["customer_id"], r["snapshot_date"].month): r for r in ScoreTable(spark, path).upsert(
        spark.createDataFrame(may, BATCH_SCHEMA)).collect()}
    assert set(after) == {(10, 5), (11, 5), (30, 5), (10, 6), (12, 6)}
    assert after[10, 6]["segment"] == "Champions"
    assert after[12, 6]["rfm_id"] == 4
    assert after[30, 5]["rfm_id"] == 5
    # The finished merge is not written out again over later ones.
    again = ScoreTable(spark, path).upsert(spark.createDataFrame([june[0][:2] + may[0][2:]], BATCH_SCHEMA))
    table.finish_interrupted()
    assert again.where("customer_id = 10 and snapshot_date = '2026-06-01'").first()["segment"] == "Potentiels"

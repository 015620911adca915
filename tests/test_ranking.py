"""Distributed exact ranks equal a single-machine row number, whatever the partitioning."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.operators.ranking import global_rank, ranks_per_measure


def skewed_rows(seed=7, n=600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0  # a third of all rows share one value
        rows.append((i * 7 + 3, 5 if hot else rnd.randint(0, 40), rnd.randint(-3, 3)))
    return rows


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_global_rank_matches_row_number(spark, parts):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "id long, v int, w int")
    got = global_rank(df, ["v", "id"], "rank", count_col="n", num_partitions=parts)
    ranks = {r["id"]: (r["rank"], r["n"]) for r in got.collect()}
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert {r[0]: (i + 1, len(rows)) for i, r in enumerate(expected)} == ranks


def test_descending_order(spark):
    rows = skewed_rows(seed=3, n=200)
    df = spark.createDataFrame(rows, "id long, v int, w int")
    got = global_rank(df, [F.desc("v"), F.asc("id")], "pos", num_partitions=4)
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert {r["id"]: r["pos"] for r in got.collect()} == {r[0]: i + 1 for i, r in enumerate(expected)}


@pytest.mark.parametrize("parts", [1, 5, 12])
def test_ranks_per_measure(spark, parts):
    rows = skewed_rows(seed=11, n=500)
    df = spark.createDataFrame(rows, "id long, v int, w int")
    got = ranks_per_measure(df, "id", ["v", "w"], num_partitions=parts).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "v", "w"])
    for m in ["v", "w"]:
        order = pdf.sort_values([m, "id"]).reset_index(drop=True)
        expected = dict(zip(order["id"], range(1, len(order) + 1)))
        assert dict(zip(got["id"], got[f"{m}_rank"])) == expected
    assert set(got["n"]) == {len(rows)}
    assert dict(zip(got["id"], got["v"])) == dict(zip(pdf["id"], pdf["v"]))


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, v int")
    assert global_rank(df, ["v", "id"], "rank").count() == 0
    assert ranks_per_measure(df, "id", ["v"]).count() == 0


def test_ranks_do_not_depend_on_layout(spark):
    """Random values, random input partitioning and partition counts: ranks stay the same."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None)
    @given(
        values=st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=60),
        parts=st.integers(min_value=1, max_value=9),
        spread=st.integers(min_value=1, max_value=5),
    )
    def check(values, parts, spread):
        rows = [(i, v) for i, v in enumerate(values)]
        df = spark.createDataFrame(rows, "id long, v int").repartition(spread)
        got = {r["id"]: r["rank"] for r in global_rank(df, ["v", "id"], "rank", num_partitions=parts).collect()}
        expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
        assert got == expected

    check()

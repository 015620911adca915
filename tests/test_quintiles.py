"""The two quintile rules against brute-force definitions."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.functions.quintiles import equal_tile, quantile_cut


def brute_tile(n: int) -> list[int]:
    """NTILE(5): sizes differ by at most one, larger tiles first."""
    q, m = divmod(n, 5)
    sizes = [q + 1 if i < m else q for i in range(5)]
    out = []
    for tile, size in enumerate(sizes, start=1):
        out += [tile] * size
    return out


def brute_cut(n: int) -> list[int]:
    """A quantile cut of the ranks 1..n into five labelled bins."""
    if n == 1:
        return [1]
    ranks = pd.Series(range(1, n + 1), dtype=float)
    return pd.qcut(ranks, 5, labels=[1, 2, 3, 4, 5]).astype(int).tolist()


def buckets(spark, n, rule):
    df = spark.range(1, n + 1).select(F.col("id").alias("r"), F.lit(n).alias("n"))
    return [row[0] for row in df.select(rule("r", "n")).orderBy("r").collect()]


@pytest.mark.parametrize("n", list(range(1, 42)) + [104, 1497])
def test_equal_tile_matches_ntile(spark, n):
    assert buckets(spark, n, equal_tile) == brute_tile(n)


@pytest.mark.parametrize("n", list(range(2, 42)) + [104, 1497])
def test_quantile_cut_matches_qcut(spark, n):
    assert buckets(spark, n, quantile_cut) == brute_cut(n)


def test_small_cases(spark):
    assert buckets(spark, 1, quantile_cut) == [1]
    assert buckets(spark, 2, quantile_cut) == [1, 5]
    assert buckets(spark, 3, quantile_cut) == [1, 3, 5]
    assert buckets(spark, 4, quantile_cut) == [1, 2, 4, 5]
    assert buckets(spark, 7, quantile_cut) == [1, 1, 2, 3, 4, 5, 5]
    assert buckets(spark, 3, equal_tile) == [1, 2, 3]
    assert buckets(spark, 7, equal_tile) == [1, 1, 2, 2, 3, 4, 5]


def test_rules_in_one_pass_over_many_sizes(spark):
    """Both rules for every n up to 300 in a single Spark job, against the brute force."""
    sizes = spark.range(1, 301).withColumnRenamed("id", "n")
    ranks = sizes.select("n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("r"))
    got = ranks.select("n", "r", quantile_cut("r", "n").alias("cut"), equal_tile("r", "n").alias("tile"))
    rows = got.orderBy("n", "r").toPandas()
    for n, group in rows.groupby("n"):
        assert group["tile"].tolist() == brute_tile(int(n))
        assert group["cut"].tolist() == brute_cut(int(n))

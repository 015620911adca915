"""The per-batch changelog sink: replays rewrite a batch, the newest row per key wins."""

from pyspark.sql import types as T

from shoplens.streaming.changelog import ChangelogSink

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_newest_batch_wins_and_replays_do_not_duplicate(spark, scratch):
    sink = ChangelogSink(f"{scratch}/log")
    assert sink.current(spark, SCHEMA, ["k"]).count() == 0
    sink.write(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), 0)
    sink.write(spark.createDataFrame([(1, "c")], SCHEMA), 1)
    sink.write(spark.createDataFrame([(1, "c")], SCHEMA), 1)  # the same batch replayed
    current = sorted(tuple(r) for r in sink.current(spark, SCHEMA, ["k"]).collect())
    assert current == [(1, "c"), (2, "b")]
    assert sink.read(spark, SCHEMA).count() == 3

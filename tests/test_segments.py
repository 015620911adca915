"""Segment labels from total scores, as a column expression and as a SQL function."""

from pyspark.sql import functions as F

from shoplens.functions.segments import register_segment_function, segment_label

CASES = [(4, "Inactifs"), (5, "A risque"), (6, "A risque"), (7, "Potentiels"), (9, "Potentiels"),
         (10, "Loyaux"), (12, "Loyaux"), (13, "Champions"), (15, "Champions"), (None, "Inactifs")]


def test_column_expression(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "score int")
    got = [r[0] for r in df.select(segment_label("score")).collect()]
    assert got == [label for _, label in CASES]


def test_sql_function(spark):
    register_segment_function(spark)
    df = spark.createDataFrame([(s,) for s, _ in CASES], "score int")
    df.createOrReplaceTempView("scores_for_labels")
    got = [r[0] for r in spark.sql("SELECT segment_for_score(score) FROM scores_for_labels").collect()]
    assert got == [label for _, label in CASES]
    plan = spark.sql("EXPLAIN SELECT segment_for_score(score) FROM scores_for_labels").collect()[0][0]
    assert "Python" not in plan

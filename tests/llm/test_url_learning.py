"""URL models and their threshold come from every decided URL; all URLs are made up."""

from pyspark.sql import functions as F

from shoplens.llm import url_filter
from shoplens.llm.language import LanguageModel, gram_counts
from shoplens.llm.url_filter import fit_url_model


def _from_all(texts):
    grams = gram_counts(texts).toPandas()
    return LanguageModel.fit(*(grams[c].to_numpy() for c in ("lang", "gram", "n")))


def test_url_models_learn_from_every_decided_url(spark):
    words = {"allow": "recipes", "block": "casino"}
    rows = [(f"http://h{i * 37 % 101}.org/{w}/{i}", v) for i in range(80) for v, w in words.items()]
    decided = spark.createDataFrame(rows, "url string, verdict string")
    model = fit_url_model(decided)
    asked = [u.encode() for u, _ in rows[:20]]
    whole = _from_all(decided.select(F.col("verdict").alias("lang"), F.col("url").alias("text")))
    assert model.models.code_lengths(asked).tolist() == whole.code_lengths(asked).tolist()


def test_the_threshold_counts_every_url(spark, monkeypatch):
    seen = []
    best = url_filter._best_threshold
    monkeypatch.setattr(url_filter, "_best_threshold", lambda counts: seen.append(counts.n.sum()) or best(counts))
    decided = spark.range(100_000).select(
        F.concat(F.lit("http://a.org/"), F.col("id")).alias("url"),
        F.when(F.col("id") % 3 == 0, "allow").otherwise("block").alias("verdict"),
    )
    assert fit_url_model(decided) is not None
    assert seen == [100_000]

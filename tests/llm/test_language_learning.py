"""Language models and usual code lengths come from every document; all texts are made up."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from shoplens.llm.language import LanguageModel, fit_languages, gram_counts, halves, predict_language, usual_code_lengths


def _from_all(texts):
    grams = gram_counts(texts).toPandas()
    return LanguageModel.fit(*(grams[c].to_numpy() for c in ("lang", "gram", "n")))


def test_languages_are_learned_from_every_document(spark):
    docs = spark.range(8000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("lang"),
        F.concat(F.lit("word "), F.sha2(F.col("id").cast("string"), 256)).alias("text"),
    )
    asked = [b"word 0123456789abcdef", b"fedcba", b""]
    assert fit_languages(docs).code_lengths(asked).tolist() == _from_all(docs).code_lengths(asked).tolist()


def test_usual_code_lengths_measure_every_document(spark):
    rows = [(i, "ab"[i % 2], f"{'one two' if i % 2 else 'drei vier'} {i * i} " * (i % 5 + 1)) for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, "c", "only once"), (61, None, "x"), (62, "a", None)], "doc_id long, lang string, text string")
    rates = {"a": [], "b": []}
    for half in (0, 1):
        asked = docs.where(halves() == half).where("lang in ('a', 'b') and text is not null")
        model = fit_languages(docs.where(halves() != half))
        for row in asked.select("lang", predict_language(model, asked)["byte_bits"].alias("rate")).collect():
            rates[row.lang].append(row.rate)
    assert {x: len(r) for x, r in rates.items()} == {"a": 30, "b": 30}
    assert usual_code_lengths(docs) == pytest.approx({x: median(r) for x, r in rates.items()}, abs=0.001)

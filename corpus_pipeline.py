"""Turn raw documents into packed training sequences.

The stages run in order, each on what the one before it kept, and each result
is written to the shared working folder before the next stage reads it, so
that a lost executor repeats one stage at most:

1. quality rules drop documents that fail, or whose source mostly fails;
2. language identification drops documents in no known language and fills in
   missing language labels;
3. near-duplicate detection keeps one document of each group;
4. mixing gives each document its place in an order in which sources alternate
   by their weights;
5. packing tokenises them, in that order, into sequences of 4096 tokens.

    python -c "import corpus_pipeline as p; p.run(spark, '/data/corpus')"
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.language import UNKNOWN, fit_languages, predict_language, usual_code_lengths
from shoplens.llm.mixing import mix_sources
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality import passing_documents
from shoplens.llm.tokenizing import tokenizer_file
from shoplens.session import ensure_workers_import, work_dir

END_ID = 2
# Texts in other languages take about twice as many bits a byte as usual, mixed ones up to 1.7 times as many.
MOST_CODE_LENGTH = 1.75


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules and come from a source that mostly does."""
    return passing_documents(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; missing labels are filled in.

    A text whose code is much longer than usual for the language that fits it
    best is in none of them.  Without any labels all documents stay as they are.
    """
    ensure_workers_import(spark)
    # Measured first, so that Spark's driver holds one model at a time.
    usual_lengths = usual_code_lengths(docs)
    model = fit_languages(docs)
    if model is None:
        return docs
    judged = docs.select(F.struct("*").alias("document"), predict_language(model, docs).alias("found"))
    foreign = F.col("found.lang_pred") == UNKNOWN
    for lang, usual in usual_lengths.items():
        too_long = F.col("found.byte_bits") > MOST_CODE_LENGTH * usual
        foreign = foreign | ((F.col("found.lang_pred") == lang) & F.coalesce(too_long, F.lit(False)))
    known = judged.where(~foreign)
    label = F.coalesce(F.col("document.lang"), F.col("found.lang_pred")).alias("lang")
    return known.select(*[label if c == "lang" else F.col(f"document.`{c}`") for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group; rows without a doc_id stay."""
    ensure_workers_import(spark)
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    whole = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    # Ids are unique in sound tables; of rows that share one, the smallest stays.
    one_each = whole.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("document").alias("document"))
    return one_each.select("document.*").union(docs.where("doc_id is null"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with `mix_position`, an order in which sources alternate by their target weights."""
    place = F.struct(F.col("doc_id").alias("id"), F.col("source").alias("name"), "position")
    places = mix_sources(docs).select(place.alias("place"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("place.id")) & F.col("document.source").eqNullSafe(
        F.col("place.name")
    )
    # A column that is called mix_position already gives way.
    columns = [F.col(f"document.`{c}`") for c in docs.columns if c != "mix_position"]
    return whole.join(places, same).select(*columns, F.col("place.position").alias("mix_position"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences filled with the documents in the order of `mix_position`, one row per piece.

    Files are read in an order of Spark's own, so the documents are sorted after reading.
    """
    ensure_workers_import(spark)
    order = ["mix_position", "doc_id"]
    ordered = docs.select("doc_id", "text", "mix_position").repartitionByRange(*order).sortWithinPartitions(*order)
    return pack_documents(ordered, tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("language id", language_id),
    ("near-duplicates", near_dedup),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under `sf_dir`; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

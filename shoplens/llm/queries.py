"""The training-data operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.chat import format_conversations, transcript_digests
from shoplens.llm.language import fit_languages, predict_language
from shoplens.llm.licenses import scan_licenses
from shoplens.llm.manifest import build_manifest, proof_digest, verify_documents
from shoplens.llm.mixing import mix_sources
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality import MEASURES, judge_documents, measure_documents
from shoplens.llm.resampling import draw_like_target
from shoplens.llm.search import search_documents
from shoplens.llm.sharding import document_size, write_shards
from shoplens.llm.token_store import read_token_store, with_ids_crc32, write_token_store
from shoplens.llm.tokenizing import tokenizer_file
from shoplens.llm.url_filter import SiteRule, judge_urls
from shoplens.session import ensure_workers_import, work_dir

END_ID = 2
SHARDS = 24

# What is known about some sites: which parts of them to take and which not.
SITE_RULES = [
    SiteRule("allow", "org/"),
    SiteRule("block", "example.org/es/"),
    SiteRule("block", "example.org/en/1"),
    SiteRule("allow", "com/fr/"),
    SiteRule("block", "com/de/"),
]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_workers_import(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def token_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token ids written to ORC in id order and read back, one checksum each."""
    path = work_dir(spark, "token-store")
    docs = _table(spark, base_dir, "documents")
    write_token_store(docs, path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return with_ids_crc32(read_token_store(spark, path))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into training sequences, one row per piece."""
    docs = _table(spark, base_dir, "documents")
    packed = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID)
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality measures and verdict, with those of its source as the host."""
    measured = measure_documents(_table(spark, base_dir, "documents")).drop("document")
    judged = judge_documents(measured)
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "host", "host_rate")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in an order that interleaves the sources to their target weights."""
    return mix_sources(_table(spark, base_dir, "documents"))


def _held_out() -> Column:
    """A quarter of the documents, by a checksum of the id, is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, predicted by models that never saw the held-out quarter."""
    docs = _table(spark, base_dir, "documents")
    model = fit_languages(docs.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), predict_language(model, docs).alias("_found"))
    return found.select("doc_id", "held_out", "_found.lang_pred", "_found.score")


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's near-duplicate component and whether it is the one to keep."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches among all documents for the whole text of every twentieth id."""
    docs = _table(spark, base_dir, "documents")
    return search_documents(docs, docs.where("doc_id % 20 = 0").withColumnRenamed("doc_id", "query_id"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document names."""
    return scan_licenses(_table(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's URL judged by site rules or by models learned from them."""
    return judge_urls(_table(spark, base_dir, "pages"), SITE_RULES)


def chat_transcripts(conversations: DataFrame) -> DataFrame:
    """Whole messages (conv_id, turn, role, text) as a log, formatted and read back."""
    ensure_workers_import(conversations.sparkSession)
    log = conversations.withColumns({"seq": F.col("turn"), "kind": F.lit("message")})
    return transcript_digests(format_conversations(log))


def target_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed like the benchmark's."""
    return draw_like_target(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document written into one of 24 shards of nearly equal size, as read back from them."""
    stored = write_shards(_table(spark, base_dir, "documents"), work_dir(spark, "shards"), SHARDS)
    text = F.col("document.text")
    return stored.select(
        "document.doc_id",
        document_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def manifest_check(documents: DataFrame, received: DataFrame) -> DataFrame:
    """Every document of a received copy checked against a manifest of the originals."""
    spark = documents.sparkSession
    ensure_workers_import(spark)
    found = verify_documents(build_manifest(documents, work_dir(spark, "manifest")), received)
    digests = ["doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root", "verified"]
    return found.select(*digests)

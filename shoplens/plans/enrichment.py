"""Product enrichment from a product-search service.

Each catalog product gets a search term (brand and name).  The service is
queried once per distinct term (`lookup_fetch`), every attempt is stored as
(term, http_status, body, fetched_at), and the stored attempts are parsed
into two grades and a match count per term (`parse_responses`): the latest
attempt wins, a successful one on a tie.  The enriched catalog is the
catalog left-joined to those results, so no product is ever dropped.

Fetching is kept apart from parsing so that parsing is a pure Spark job over
stored responses; the fetch itself is the only Python step and runs on
distinct terms only, whose attempts are appended to a log as they are made.
"""

from __future__ import annotations

import datetime as _dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.responses import (
    first_product_grade,
    is_success,
    match_count,
    parsed_body,
)
from shoplens.functions.text import search_term
from shoplens.operators.checkpoints import materialize
from shoplens.plans.reports import product_catalog, sales_lines
from shoplens.sources.schemas import LOOKUP_RESPONSES, MONEY_SUM

RESULT_COLUMNS = ["nutriscore", "ecoscore", "match_count"]


def search_terms(catalog: DataFrame) -> DataFrame:
    """product_id and its search term."""
    return catalog.select("product_id", search_term("brand", "name").alias("term"))


def parse_attempts(responses: DataFrame) -> DataFrame:
    """Every stored attempt with its success flag, grades and match count."""
    v = parsed_body("body")
    with_variant = responses.withColumn("_v", v)
    ok = is_success(F.col("http_status"), F.col("body"), F.col("_v"))
    with_ok = with_variant.withColumn("success", ok)
    return with_ok.select(
        "term",
        "http_status",
        "fetched_at",
        "success",
        first_product_grade(F.col("_v"), F.col("success"), "nutriscore_grade").alias(
            "nutriscore"
        ),
        first_product_grade(F.col("_v"), F.col("success"), "ecoscore_grade").alias("ecoscore"),
        match_count(F.col("_v"), F.col("success")).alias("match_count"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """One result per distinct term, from its latest attempt (success wins a tie).

    The choice is a `max` over a struct ordered (fetched_at, success, ...),
    a mergeable aggregate, so a term with many attempts costs one row per
    map task in the shuffle.
    """
    attempts = parse_attempts(responses)
    best = attempts.groupBy("term").agg(
        F.max(
            F.struct(
                "fetched_at",
                "success",
                "http_status",
                "nutriscore",
                "ecoscore",
                "match_count",
            )
        ).alias("_best")
    )
    return best.select(
        "term",
        F.col("_best.http_status").alias("http_status"),
        F.col("_best.nutriscore").alias("nutriscore"),
        F.col("_best.ecoscore").alias("ecoscore"),
        F.col("_best.match_count").alias("match_count"),
    )


def enrich_catalog(catalog: DataFrame, parsed: DataFrame) -> DataFrame:
    """The catalog with grades and match count by term; unmatched terms get (null, null, 0)."""
    with_terms = catalog.withColumn("term", search_term("brand", "name"))
    results = parsed.select("term", *RESULT_COLUMNS)
    return with_terms.join(results, "term", "left").select(
        "product_id",
        "name",
        "brand",
        "price",
        "category",
        "nutriscore",
        "ecoscore",
        F.coalesce("match_count", F.lit(0)).cast("long").alias("match_count"),
    )


def enriched_products(
    products: DataFrame, categories: DataFrame, responses: DataFrame
) -> DataFrame:
    return enrich_catalog(product_catalog(products, categories), parse_responses(responses))


def brand_grade_coverage(enriched: DataFrame) -> DataFrame:
    """Products, nutrition-graded and eco-graded products per brand as stored."""
    return enriched.groupBy("brand").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.count("nutriscore").alias("graded_count"),
        F.count("ecoscore").alias("eco_graded_count"),
    )


def graded_product_sales(orders: DataFrame, lines: DataFrame, enriched: DataFrame) -> DataFrame:
    """Units, revenue and distinct products sold per nutrition grade.

    Sales are first reduced to one row per product (partial aggregation
    absorbs a best-selling product), then joined to the enriched catalog.
    """
    per_product = sales_lines(orders, lines).groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("amount").alias("revenue")
    )
    graded = per_product.join(enriched.select("product_id", "nutriscore"), "product_id")
    return graded.groupBy("nutriscore").agg(
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("product_count"),
    )


def enrichment_counts(enriched: DataFrame) -> DataFrame:
    """One row: enriched products and those with a nutrition grade."""
    return enriched.agg(
        F.count(F.lit(1)).alias("enriched_count"), F.count("nutriscore").alias("graded_count")
    )


def run_product_enrichment(
    products: DataFrame,
    categories: DataFrame,
    responses: DataFrame,
    responses_path: str,
    enriched_path: str,
) -> DataFrame:
    """The enrichment branch of the daily run; returns enriched and graded counts.

    Every stored response is kept (written to `responses_path`) before it is
    parsed, and the enriched catalog is written to `enriched_path`.  Both
    writes overwrite, so a second run leaves the same tables and counts.
    """
    responses.write.mode("overwrite").parquet(responses_path)
    kept = responses.sparkSession.read.schema(LOOKUP_RESPONSES).parquet(responses_path)
    enriched = enriched_products(products, categories, kept)
    enriched.write.mode("overwrite").parquet(enriched_path)
    written = responses.sparkSession.read.parquet(enriched_path)
    return enrichment_counts(written)


# ---------------------------------------------------------------- live lookups

# The public product-search endpoint and the query parameters the shop sends
# with each term: a simple search, processed, as JSON, first hit only.
SEARCH_URL = "https://world.openfoodfacts.org/cgi/search.pl"
SEARCH_PARAMS = {"search_simple": 1, "action": "process", "json": 1, "page_size": 1}
TIMEOUT_SECONDS = 5.0
PAUSE_SECONDS = 0.2

Fetcher = Callable[[str], tuple[int | None, str | None]]


def request_url(term: Column | str = "term", base_url: str = SEARCH_URL) -> Column:
    """The search request for a term: the URL-encoded term and the fixed parameters."""
    col = F.col(term) if isinstance(term, str) else term
    fixed = "".join(f"&{k}={v}" for k, v in SEARCH_PARAMS.items())
    return F.concat(F.lit(f"{base_url}?search_terms="), F.url_encode(col), F.lit(fixed))


def http_fetcher(timeout: float = TIMEOUT_SECONDS) -> Fetcher:
    """A fetcher of one request URL returning (status, body).

    A timeout or transport error gives (None, None); an HTTP error gives its
    status and body.
    """

    def fetch(url: str) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None

    return fetch


def lookup_fetch(
    catalog: DataFrame,
    fetcher: Fetcher | None = None,
    parallelism: int = 1,
    pause_seconds: float = PAUSE_SECONDS,
) -> DataFrame:
    """Query the search service once per distinct term; one row per attempt.

    Terms are de-duplicated in Spark and spread over `parallelism` tasks (the
    number of concurrent callers, which with the pause bounds the request rate).
    The result has the stored-response schema; store it before parsing, because
    a re-run task fetches again.  `fetch_missing` does both.
    """
    terms = search_terms(catalog).select("term").distinct()
    return _query_service(terms, fetcher or http_fetcher(), parallelism, pause_seconds)


def _query_service(terms: DataFrame, fetch: Fetcher, parallelism: int, pause_seconds: float) -> DataFrame:
    """One attempt per row of `terms`; `fetch` maps a request URL to (status, body)."""

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for term, url in zip(batch["term"], batch["url"]):
                status, body = fetch(url)
                rows.append((term, status, body, _dt.datetime.now(_dt.timezone.utc)))
                if pause_seconds:
                    time.sleep(pause_seconds)
            out = pd.DataFrame(rows, columns=["term", "http_status", "body", "fetched_at"])
            out["http_status"] = out["http_status"].astype("Int32")
            yield out

    requests = terms.select("term", request_url("term").alias("url")).repartition(parallelism)
    return requests.mapInPandas(call, LOOKUP_RESPONSES)


def read_attempts(spark: SparkSession, log_path: str) -> DataFrame:
    """The stored attempts; a log that does not exist yet is empty."""
    try:
        return spark.read.schema(LOOKUP_RESPONSES).parquet(log_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or ""):
            return spark.createDataFrame([], LOOKUP_RESPONSES)
        raise


def fetch_missing(
    catalog: DataFrame,
    log_path: str,
    fetcher: Fetcher | None = None,
    parallelism: int = 1,
    pause_seconds: float = PAUSE_SECONDS,
    terms_per_write: int = 500,
) -> DataFrame:
    """Look up the terms that the attempt log has no answer for; returns the whole log.

    About `terms_per_write` attempts at a time are appended to the log, so a run that
    stops loses at most that many, and the next run asks only for what is missing:
    terms never tried and terms whose attempts all failed.  Parse the log with
    `parse_responses`.
    """
    spark = catalog.sparkSession
    answered = parse_attempts(read_attempts(spark, log_path)).where("success").select("term").distinct()
    missing = search_terms(catalog).select("term").distinct().join(answered, "term", "left_anti")
    # Fixed before the log grows, since it is derived from the log.
    missing = materialize(missing)
    writes = -(-missing.count() // terms_per_write)
    for number in range(writes):
        part = missing.where(F.pmod(F.xxhash64("term"), F.lit(writes)) == number)
        attempts = _query_service(part, fetcher or http_fetcher(), parallelism, pause_seconds)
        attempts.write.mode("append").parquet(log_path)
    return read_attempts(spark, log_path)

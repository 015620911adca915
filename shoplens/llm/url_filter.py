"""URL filtering by site rules, extended to all URLs by character language models.

Rules decide the URLs of known sites.  The URLs they accept and reject teach
two variable-order Markov models of bytes; for a URL without a rule the
difference of its log-likelihoods under the two, per byte, is compared with a
threshold calibrated on all decided URLs, each scored by models that didn't see it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.language import LanguageModel, fit_languages

ALLOW, BLOCK = "allow", "block"
_SLICE_URLS = 5000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class SiteRule:
    """`site` is a host and the start of a path, such as `example.org/shop/`."""

    verdict: str
    site: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://` up to /, ?, # or the end, A-Z lower-cased; then up to ?, # or the end."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER)
    blank = F.lit("")
    return F.coalesce(host, blank), F.coalesce(F.regexp_extract(url, parts, 2), blank)


def fitting_rule(rules: list[SiteRule], host: Column, path: Column) -> Column:
    """The longest rule (a struct of site and verdict) that fits, else null.

    A rule fits its host and all subdomains of it, where the path starts with the rule's.
    """
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.site), r.site)):
        site, slash, rest = rule.site.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
        chosen = F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, chosen).otherwise(found)
    return found


@dataclass
class UrlModel:
    """The two models, and the least advantage in bits a byte at which a URL is allowed."""

    models: LanguageModel
    threshold: float


def _advantages(models: LanguageModel, urls: list[bytes | None]) -> np.ndarray:
    bits = models.code_lengths(urls)
    length = np.array([max(len(u or b""), 1) for u in urls])
    # Rounded, so that any number of URLs has few different advantages.
    return np.round((bits[:, models.languages.index(BLOCK)] - bits[:, models.languages.index(ALLOW)]) / length, 3)


def _compare(spark: SparkSession, models: LanguageModel, url: Column) -> Column:
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf("double")
    def compare(urls: pa.Array) -> pa.Array:
        parts = [urls.slice(i, _SLICE_URLS).to_pylist() for i in range(0, len(urls), _SLICE_URLS)]
        return pa.array(np.concatenate([np.zeros(0), *(_advantages(shared.value, part) for part in parts)]))

    return compare(url.cast("binary"))


def _learn(texts: DataFrame) -> LanguageModel | None:
    """The models of both verdicts; None if one has no URLs."""
    models = fit_languages(texts)
    return models if models and models.languages == [ALLOW, BLOCK] else None


def _best_threshold(counts: pd.DataFrame) -> float:
    """Where the fewest URLs are on the wrong side, both verdicts weighing the same.

    `counts` has how many URLs (n) of each verdict (lang) have each advantage.
    """
    table = counts.pivot_table(index="advantage", columns="lang", values="n", aggfunc="sum", fill_value=0)
    if set(table.columns) != {ALLOW, BLOCK}:
        return 0.0
    lost = table[ALLOW].cumsum() / table[ALLOW].sum()
    passed = 1 - table[BLOCK].cumsum() / table[BLOCK].sum()
    best = int(np.argmin(lost + passed))
    return float(table.index[best : best + 2].to_numpy().mean())


def halves() -> Column:
    """0 or 1, by a hash of the URL in `text`."""
    return F.pmod(F.xxhash64("text", F.lit("calibration")), F.lit(2))


def fit_url_model(decided: DataFrame) -> UrlModel | None:
    """Learn from all of `decided` (url, verdict); None unless there are URLs of both verdicts.

    The threshold is the one with the fewest errors on all of them, where each
    half is scored by models that learned from the other.
    """
    texts = decided.select(F.col("verdict").alias("lang"), F.col("url").alias("text"))
    models = _learn(texts)
    if models is None:
        return None
    counts = []
    for half in (0, 1):
        others = _learn(texts.where(halves() != half))
        if others is not None:
            advantage = _compare(decided.sparkSession, others, F.col("text")).alias("advantage")
            scored = texts.where(halves() == half).select("lang", advantage)
            counts.append(scored.groupBy("lang", "advantage").agg(F.count(F.lit(1)).alias("n")).toPandas())
    return UrlModel(models, _best_threshold(pd.concat(counts)) if counts else 0.0)


def judge_urls(pages: DataFrame, rules: list[SiteRule]) -> DataFrame:
    """Judge every row of `pages` (page_id, url; more columns are ignored).

    Returns page_id, host, path, rule (the longest that fits, else null),
    verdict (allow or block) and advantage (how many bits a byte more likely
    the URL is among allowed ones; null where a rule decides).  A null URL or
    one without a host is blocked, as there is nothing to fetch.  Without
    decided URLs of both kinds to learn from, URLs without a rule are allowed.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", F.col("url").cast("string"), host.alias("host"), path.alias("path"))
    ruled = split.withColumn("_rule", fitting_rule(rules, F.col("host"), F.col("path")))
    decided = ruled.where("_rule is not null").select("url", F.col("_rule.verdict").alias("verdict"))
    model = fit_url_model(decided)
    if model is None:
        advantage, allowed = F.lit(None).cast("double"), F.lit(True)
    else:
        advantage = F.when(F.col("_rule").isNull(), _compare(pages.sparkSession, model.models, F.col("url")))
        allowed = F.col("advantage") >= model.threshold
    learned = F.when((F.col("host") != "") & allowed, ALLOW).otherwise(BLOCK)
    return ruled.withColumn("advantage", advantage).select(
        "page_id",
        "host",
        "path",
        F.col("_rule.site").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), learned).alias("verdict"),
        "advantage",
    )

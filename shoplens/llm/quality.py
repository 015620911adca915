"""Document quality rules with a verdict on the whole host.

Each document is measured from its whole text with built-in functions.  A
document that is too short or mostly repeats itself fails.  The failures of a
host are then turned into a rate, shrunk towards the rates of all hosts by a
beta prior fitted to them, so that a host with few documents isn't judged by
chance; documents of a host whose shrunk rate is too high are rejected too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.sizes import broadcast_if_small
from shoplens.operators.checkpoints import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_RATE = 0.5

_SPACES = "[\\x20\\x09-\\x0D]+"
_NO_SPACE = "[^\\x20\\x09-\\x0D]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(hashes: Column) -> Column:
    """Words covered by three-word windows that occur twice or more; `hashes` has one hash per window.

    Windows are sorted by hash to find the repeated ones, and their places
    back into reading order; each then adds the words since the one before.
    """
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def covered(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda x, i: F.get(ordered, i + 1)["hash"].eqNullSafe(x["hash"])
            | F.get(ordered, i - 1)["hash"].eqNullSafe(x["hash"]),
        )
        starts = F.array_sort(F.transform(repeated, lambda x: x["at"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
            lambda done, at: F.struct(
                (done["words"] + F.least(F.lit(3), at - done["last"])).alias("words"), at.alias("last")
            ),
            lambda done: done["words"],
        )

    # A one-element array binds the sorted windows once for all their uses.
    return F.transform(F.array(placed), covered)[0]


def measure_documents(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """The measures of each row of `docs` (doc_id, text, a host column and any others).

    Returns `document` (the whole input row as a struct, so that no name can
    clash), doc_id, host, the measures and base_failed:

    * n_words, word_chars: words (runs of anything but ASCII white space) and
      the code points in them;
    * n_symbols: characters that are one of #*$%&|<>;
    * n_dup_lines: lines holding a word that equal an earlier line;
    * n_repeat_words: words in three-word windows that occur at least twice;
    * base_failed: under 50 words, or over half of the words repeated.

    A null text has no words and fails.  Repeated rows are measured one by
    one.  An empty table gives no rows.
    """
    text, words, hashes = F.col("_text"), F.col("_words"), F.col("_hashes")
    lines = F.col("_lines")
    kept = ["document", "doc_id", "host"]
    split = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        F.col("doc_id"),
        F.col(host_col).alias("host"),
        F.coalesce(F.col("text"), F.lit("")).alias("_text"),
    ).select(
        *kept,
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_NO_SPACE)).alias("_lines"),
        F.array_remove(F.split(text, _SPACES), "").alias("_words"),
    )
    n_windows = F.greatest(F.size(words) - 2, F.lit(0))
    hashed = split.select(
        *kept,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.slice(
            F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
            1,
            n_windows,
        ).alias("_hashes"),
    )
    some_repeated = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return hashed.select(
        *kept,
        *MEASURES[:-1],
        F.when(some_repeated, _repeated_words(hashes)).otherwise(0).cast("long").alias("n_repeat_words"),
    ).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, failures and the shrunk failure rate `host_rate`.

    The beta prior has the mean of the hosts' raw rates and the variance of their true
    ones: what the raw rates vary by beyond the chance that comes with few documents.
    If nothing is left of it, the hosts are alike and every one gets the common mean.
    A null host is a host of its own.
    """
    hosts = materialize(
        measured.groupBy("host").agg(
            F.count(F.lit(1)).alias("host_docs"), F.sum(F.col("base_failed").cast("long")).alias("host_failed")
        )
    )
    raw = F.col("host_failed") / F.col("host_docs")
    seen = hosts.agg(F.avg(raw).alias("mean"), F.var_pop(raw).alias("raw"), F.avg(1 / F.col("host_docs")).alias("few"))
    spread = F.col("mean") * (1 - F.col("mean"))
    beyond_chance = (F.col("raw") - spread * F.col("few")) / (1 - F.col("few"))
    # Hosts of one document each can't be told from chance.
    true_variance = F.when(F.col("few") < 1, beyond_chance).otherwise(0.0)
    prior = seen.select("mean", F.least(true_variance, spread).alias("variance"))
    strength = spread / F.col("variance") - 1
    shrunk = (F.col("host_failed") + F.col("mean") * strength) / (F.col("host_docs") + strength)
    return hosts.join(F.broadcast(prior)).select(
        "host",
        "host_docs",
        "host_failed",
        F.when(F.col("variance") > 0, shrunk).otherwise(F.col("mean")).alias("host_rate"),
    )


def _with_host_rate(measured: DataFrame, rates: DataFrame) -> DataFrame:
    rates = broadcast_if_small(rates.select(F.col("host").alias("_host"), "host_rate"))
    return measured.join(rates, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")


def judge_documents(measured: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Join the hosts' verdicts back to `measured` (see `measure_documents`): adds host_rate and kept.

    A document is kept if it passed the base rules and its host's shrunk rate
    of failures is at most `max_host_rate`.  `measured` is written out first:
    the hosts' rates and the documents need it, and a filter on the result must
    not be moved into the measuring, where it would repeat the work.
    """
    measured = materialize(measured)
    kept = ~F.col("base_failed") & (F.col("host_rate") <= max_host_rate)
    return _with_host_rate(measured, host_rates(measured)).withColumn("kept", kept)


def passing_documents(docs: DataFrame, host_col: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The rows of `docs` that `judge_documents` keeps.

    Only two of the measures decide, so measuring once for the hosts and once for the
    documents costs less than writing all texts out in between.
    """
    measured = measure_documents(docs, host_col)
    # A filter is not moved below an explode, where it would repeat the measuring.
    fixed = measured.select("document", "host", F.explode(F.array("base_failed")).alias("failed"))
    passed = fixed.where(~F.col("failed"))
    judged = _with_host_rate(passed, host_rates(measured))
    return judged.where(F.col("host_rate") <= max_host_rate).select("document.*")

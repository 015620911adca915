"""Exact top-k search by BM25 over an inverted index with block-max pruning.

A task reads its part of the documents in shards of a bounded size, builds the
inverted index of one shard at a time in memory and answers every query on it.
The queries come in groups of a bounded size, which are broadcast one after the
other; so neither the index nor the queries need to fit anywhere as a whole, and
only the best k of each shard are shuffled.  Word rarity and mean length are those of all documents, which makes
the scores of different shards comparable: the best k of each shard hold the
best k of all.

Whole texts as queries share mostly common words with a document.  What these
add to its score is the product of two tables, of their weights in the queries
and their impacts in the documents, which is far quicker than walking long
lists.  It also gives a first bound of the k-th best score.

All other words have lists, with the highest impact in each block of
neighbouring documents.  As in block-max WAND, blocks whose highest impacts
cannot add up to the k-th best score are skipped.  Many queries are answered
with the same array operations, where a cursor on each word's list would test
one document at a time.  Documents that begin with the same words in hash
order are neighbours, so that copies share a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.shingles import word_slices
from shoplens.llm.workers import releasing
from shoplens.operators.checkpoints import materialize
from shoplens.session import work_dir

SATURATION = 1.2
LENGTH_SHARE = 0.75
# Distinct words, summed over documents, that one shard's index holds: about 0.4 GB while it is built.
SHARD_WORDS = 5_000_000
# Distinct words, summed over queries, that are broadcast at once: about 50 MB.
GROUP_WORDS = 3_000_000
BLOCK_DOCS = 2048
# So many words, those in most documents, are scored by a table.
COMMON_WORDS = 512
# Scores that are added up at once, for as many queries as that allows.
BATCH_WORK = 1_000_000
NO_WORDS = np.zeros(0, np.int64)
# Bounds and rough scores are summed in single precision; this covers the difference.
ROUNDING = 1 - 1e-4


def count_words(texts: DataFrame) -> DataFrame:
    """`id` with its text's length in words, and its distinct words (as hashes) with their counts."""

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 1000):
                batch = whole.slice(first, 1000)
                found = [
                    np.unique(words[begin:end], return_counts=True)
                    for words, edges in word_slices(batch.column("text"))
                    for begin, end in zip(edges[:-1], edges[1:], strict=True)
                ]
                ends = np.cumsum([0] + [len(words) for words, _ in found]).astype(np.int32)
                words = np.concatenate([words for words, _ in found]).view(np.int64)
                counts = np.concatenate([counts for _, counts in found]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array([int(counts.sum()) for _, counts in found], pa.int64()),
                        pa.ListArray.from_arrays(ends, words),
                        pa.ListArray.from_arrays(ends, counts),
                    ],
                    names=["id", "n_words", "words", "counts"],
                )

    return texts.mapInArrow(count, "id long, n_words long, words array<long>, counts array<int>")


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end, one span after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Whether an entry differs from the one before it in any of the columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _places(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of `words` the sorted array `known` holds, and where."""
    at = np.searchsorted(known, words)
    held = at < len(known)
    held[held] = known[at[held]] == words[held]
    return held, at[held]


def _kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest score of each row, as a column; 0 where there are fewer."""
    return np.partition(scores, -k)[:, [-k]] if scores.shape[1] >= k else np.zeros((len(scores), 1))


class ShardIndex:
    """An inverted index of some documents, with the highest impact per word and block.

    The `common` words have no lists, but a column each in a table of impacts.
    """

    def __init__(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
        words: np.ndarray,
        counts: np.ndarray,
        block_docs: int = BLOCK_DOCS,
        common: np.ndarray = NO_WORDS,
    ) -> None:
        """`lengths` are relative to the mean; `words` and `counts` hold `sizes` entries per document."""
        firsts = np.cumsum(sizes) - sizes
        order = np.lexsort((words[firsts + (sizes > 1)], words[firsts]))
        self.ids = ids[order]
        place = np.empty(len(ids), np.int32)
        place[order] = np.arange(len(ids), dtype=np.int32)
        docs = np.repeat(place, sizes)
        flat = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * np.repeat(lengths, sizes))
        impacts = counts * (SATURATION + 1) / (counts + flat)
        del flat
        self.common = common
        held, column = _places(common, words)
        self.common_impacts = np.zeros((len(ids), len(common)))
        self.common_impacts[docs[held], column] = impacts[held]
        self.rough_impacts = self.common_impacts.astype(np.float32)
        words, docs, impacts = words[~held], docs[~held], impacts[~held]
        by_word = np.lexsort((docs, words))
        words, self.docs, self.impacts = words[by_word], docs[by_word], impacts[by_word]
        self.block_starts = np.arange(0, len(ids), block_docs)
        blocks = self.docs // block_docs
        starts = np.flatnonzero(_starts(words, blocks))
        self.entry_starts = np.r_[starts, len(words)]
        self.entry_blocks = blocks[starts]
        self.entry_impacts = np.maximum.reduceat(self.impacts, starts) if len(starts) else self.impacts
        word_entries = np.flatnonzero(_starts(words[starts]))
        self.words = words[starts[word_entries]]
        self.word_entries = np.r_[word_entries, len(starts)]

    def search_all(
        self, sizes: np.ndarray, words: np.ndarray, weights: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The k best documents of queries with `sizes` words each: their queries' numbers, ids and scores.

        Best first, and the smaller id first among equals.
        """
        query = np.repeat(np.arange(len(sizes)), sizes)
        listed, at = _places(self.words, words)
        postings = np.zeros(len(words), np.int64)
        postings[listed] = self.entry_starts[self.word_entries[at + 1]] - self.entry_starts[self.word_entries[at]]
        work = np.cumsum(np.bincount(query, postings, len(sizes)) + len(self.ids) + len(self.common))
        cuts = np.flatnonzero(np.diff(work // BATCH_WORK)) + 1
        ends = np.r_[0, np.cumsum(sizes)]
        for first, last in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
            some = slice(ends[first], ends[last])
            lists = at[np.count_nonzero(listed[: some.start]) :][: np.count_nonzero(listed[some])]
            found, ids, scores = self._search(
                last - first, query[some] - first, words[some], weights[some], listed[some], lists, k
            )
            yield found + first, ids, scores

    def search(self, words: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents for one query."""
        return next(self.search_all(np.array([len(words)]), words, weights, k))[1:]

    def _search(
        self,
        queries: int,
        query: np.ndarray,
        words: np.ndarray,
        weights: np.ndarray,
        listed: np.ndarray,
        lists: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """`query` and `weights` of `words`, of which those `listed` have the given `lists`."""
        held, column = _places(self.common, words)
        table = queries, len(self.common)
        common = np.bincount(query[held] * table[1] + column, weights[held], table[0] * table[1]).reshape(table)
        rough = common.astype(np.float32) @ self.rough_impacts.T

        begins, ends = self.word_entries[lists], self.word_entries[lists + 1]
        entries = _spans(begins, ends)
        query, weights = (np.repeat(x[listed], ends - begins) for x in (query, weights))
        blocks = self.entry_blocks[entries]
        bounds = np.maximum.reduceat(rough, self.block_starts, axis=1) + np.bincount(
            query * len(self.block_starts) + blocks,
            self.entry_impacts[entries] * weights,
            queries * len(self.block_starts),
        ).reshape(queries, -1)
        # The k-th best score is at least what common words alone give.
        picked = (bounds >= _kth_best(rough, k) * ROUNDING)[query, blocks]
        entries, query, weights = entries[picked], query[picked], weights[picked]

        begins, ends = self.entry_starts[entries], self.entry_starts[entries + 1]
        postings = _spans(begins, ends)
        cells = np.repeat(query * len(self.ids), ends - begins)
        cells += self.docs[postings]
        impacts = np.repeat(weights, ends - begins)
        impacts *= self.impacts[postings]
        sums = np.bincount(cells, impacts, queries * len(self.ids)).reshape(queries, -1)
        # In blocks left out, documents lack a part of their score, but even the whole would be too low.
        nearly = sums + rough
        query, docs = np.nonzero((nearly > 0) & (nearly >= _kth_best(nearly, k) * ROUNDING))
        ids, scores = self.ids[docs], sums[query, docs] + (self.common_impacts[docs] * common[query]).sum(axis=1)
        order = np.lexsort((ids, -scores, query))
        rank = np.arange(len(order)) - np.searchsorted(query, query)
        best = order[rank < k]
        return query[best], ids[best], scores[best]


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()


def _build(parts: list[pa.RecordBatch], mean: float, common: np.ndarray) -> ShardIndex:
    ids, lengths = (np.concatenate([p.column(c).to_numpy() for p in parts]) for c in ("id", "n_words"))
    lists = [(*_flat(p.column("words")), _flat(p.column("counts"))[1]) for p in parts]
    parts.clear()
    return ShardIndex(ids, lengths / mean, *(np.concatenate(x) for x in zip(*lists, strict=True)), common=common)


def _answer(index: ShardIndex, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    sizes, words = _flat(queries.column("words"))
    _, weights = _flat(queries.column("weights"))
    asked = queries.column("id").to_numpy()
    for query, ids, scores in index.search_all(sizes, words, weights, k):
        yield pa.RecordBatch.from_arrays(
            [pa.array(asked[query]), pa.array(ids), pa.array(scores)], ["query_id", "doc_id", "score"]
        )


def _search_all(
    indexed: DataFrame, queries: pa.Table, common: np.ndarray, mean: float, k: int, shard_words: int
) -> DataFrame:
    """query_id, doc_id and score of the k best documents in every shard, for each query."""
    shared = indexed.sparkSession.sparkContext.broadcast(queries)

    @releasing
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []
        words = 0
        for batch in chain(batches, [None]):
            if batch is not None:
                parts.append(batch)
                words += len(batch.column("words").flatten())
            if words and (batch is None or words >= shard_words):
                index, words = _build(parts, mean, common), 0
                parts = []
                for asked in shared.value.to_batches(max_chunksize=1000):
                    if len(asked):
                        yield from _answer(index, asked, k)

    return indexed.select("id", "n_words", "words", "counts").mapInArrow(search, "query_id long, doc_id long, score double")


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_words: int = SHARD_WORDS,
    group_words: int = GROUP_WORDS,
) -> DataFrame:
    """The k best documents (doc_id, text) for each query (query_id, text), by BM25.

    Returns query_id, rank from 1, doc_id and score.  Words are runs of
    anything but ASCII white space, with A-Z as a-z; a word that a query
    repeats counts as often.  Only documents that share a word with the query
    are found, so a query without words (or null) has no result.  Equal scores
    rank by doc_id.  Repeated documents are ranked each on its own; texts with
    the same query_id are one query, to which equal texts add nothing.  Rows
    without an id are left out, as no result could name them.
    """
    counted = materialize(
        count_words(docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text"))
    )
    total = counted.agg(F.count(F.lit(1)).alias("docs"), F.avg("n_words").alias("mean")).first()
    indexed = counted.where("n_words > 0")

    holders = materialize(
        indexed.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    )
    # The same words for all shards, so that equal documents get equal scores everywhere.
    most_held = holders.orderBy(F.desc("holders"), "word").limit(COMMON_WORDS).select("word")
    common = np.sort(most_held.toArrow().column("word").to_numpy())
    asked = count_words(
        queries.where("query_id is not null").select(F.col("query_id").cast("long").alias("id"), "text")
    ).select("id", F.explode(F.arrays_zip("words", "counts")).alias("_w"))
    rarity = F.log1p((F.lit(total.docs) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weighted = materialize(
        asked.select("id", F.col("_w.words").alias("word"), F.col("_w.counts").alias("n"))
        .join(holders, "word")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set(F.struct("word", (F.col("n") * rarity).alias("weight")))).alias("_w"))
        .select("id", F.col("_w.word").alias("words"), F.col("_w.weight").alias("weights"))
    )
    size = weighted.agg(F.sum(F.size("words"))).first()[0] or 0
    groups = max(1, -(-size // group_words))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    path = work_dir(docs.sparkSession, "search-results")
    for group in range(groups):
        some = weighted.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()
        (
            _search_all(indexed, some, common, total.mean or 1.0, k, shard_words)
            .withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score")
            .write.mode("append")
            .parquet(path)
        )
    return docs.sparkSession.read.schema("query_id long, rank int, doc_id long, score double").parquet(path)

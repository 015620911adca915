"""Draw documents whose words are distributed like those of a target corpus.

A text's features are its runs of 1 to `max_run` consecutive words.  Each falls
into one of `buckets` buckets by the CRC-32 of its bytes.  A bucket's gain is the
logarithm of how much more often the target uses it than the documents do, and a
document's weight is the mean gain of its features.  Adding Gumbel noise to the
weights and keeping the highest sums draws documents with chances in proportion
to their importance, without replacement.

The checksums of all words of a batch are computed at once.  A CRC is linear: each
byte contributes a value that depends only on itself and its distance from the
end of the word, and the contributions are XORed together.  They come from a
table; words longer than the table are cut into blocks, whose values are shifted
and folded pairwise.

Nothing grows with the corpus but the rows themselves: counts are reduced to one
row per bucket before they reach the driver, and ranks come from a distributed
sort.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.workers import releasing
from shoplens.operators.checkpoints import materialize
from shoplens.operators.ranking import global_rank

# Bytes of a word that one look-up table covers.
_BLOCK = 64
# Texts handled at once, in bytes, so that working arrays stay small.
_SLICE_BYTES = 1_000_000
_ONES = 0xFFFFFFFF

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Digits, lower-case letters and every byte of a non-ASCII character.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True

_OF_ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(_BLOCK + 1)], np.uint32)
_CONTRIBUTION = np.array(
    [[zlib.crc32(bytes([b, *bytes(d)])) for b in range(256)] for d in range(_BLOCK)], np.uint32
) ^ _OF_ZEROS[1:, None]
# What each byte of a block's value becomes when another block follows.
_SHIFT = np.array(
    [[zlib.crc32(bytes(_BLOCK), (b << 8 * i) ^ _ONES) ^ _ONES for b in range(256)] for i in range(4)],
    np.uint32,
)


def _shifted(shift: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = shift[0][values & 255]
    for i in range(1, 4):
        out = out ^ shift[i][(values >> (8 * i)) & 255]
    return out


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every non-empty span `data[start:end]`; spans may overlap."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    length = ends - starts
    until = np.cumsum(length)
    place = np.arange(until[-1])
    from_end = np.repeat(until, length) - 1 - place
    byte = data[place + np.repeat(starts - (until - length), length)]
    first = until - length
    long = int(length.max()) > _BLOCK
    if long:
        cut = from_end % _BLOCK == _BLOCK - 1
        cut[first] = True
        first = np.flatnonzero(cut)
    value = np.bitwise_xor.reduceat(_CONTRIBUTION[from_end % _BLOCK, byte], first)
    if not long:
        return value ^ _OF_ZEROS[length]
    # Blocks are numbered from the end of their span; each round folds pairs of them.
    block, shift = from_end[first] // _BLOCK, _SHIFT
    begins = np.isin(first, until - length)
    while block.any():
        odd = block % 2 == 1
        value[odd] = _shifted(shift, value[odd])
        kept = np.flatnonzero(odd | begins)
        value = np.bitwise_xor.reduceat(value, kept)
        block, begins = block[kept] // 2, begins[kept]
        shift = _shifted(shift, shift)
    lengths, which = np.unique(length, return_inverse=True)
    return value ^ np.array([zlib.crc32(bytes(int(n))) for n in lengths], np.uint32)[which]


def _features(data: np.ndarray, ends: np.ndarray, max_run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, then the text and the checksum of each feature, for texts ending at `ends`."""
    data = _LOWER[data]
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = ends[ends < len(data)]
    begins[edges] = inside[edges]
    letters, at = data[inside], np.flatnonzero(begins)
    text = np.searchsorted(ends, at, side="right")
    start = (np.cumsum(inside) - 1)[at]
    length = np.diff(np.append(start, len(letters)))
    number = np.arange(len(at))
    # The words one after another with one space between them, so that runs are spans too.
    joined = np.full(len(letters) + len(at), 32, np.uint8)
    joined[np.arange(len(letters)) + np.repeat(number, length)] = letters
    start = start + number
    texts, sums = [], []
    for run in range(1, max_run + 1):
        first = number[: len(at) - run + 1]
        last = first + run - 1
        whole = text[first] == text[last]
        first, last = first[whole], last[whole]
        texts.append(text[first])
        sums.append(crc32_of_spans(joined, start[first], start[last] + length[last]))
    return np.bincount(text, minlength=len(ends)), np.concatenate(texts), np.concatenate(sums)


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole texts as UTF-8 bytes with their ends, about a megabyte at a time; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first] : offsets[last]], offsets[first + 1 : last + 1] - offsets[first]
        first = last


def count_features(docs: DataFrame, buckets: int, max_run: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for data, ends in _slices(batch.column("text")):
                _, _, sums = _features(data, ends, max_run)
                found += np.bincount(sums % buckets, minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["bucket", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    total = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        total[bucket] = n
    return total


def bucket_gains(ours: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares, target to documents, rounded down."""
    buckets, size, wanted = len(ours), int(ours.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((int(t) + 1) * (size + buckets) / ((int(s) + 1) * (wanted + buckets))))
            for s, t in zip(ours, target, strict=True)
        ],
        np.int64,
    )


def weigh_documents(docs: DataFrame, gains: np.ndarray, max_run: int) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain of the features rounded down (none: 0)."""
    buckets = len(gains)

    @releasing
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], []]
            for data, ends in _slices(batch.column("text")):
                words, text, sums = _features(data, ends, max_run)
                n = np.bincount(text, minlength=len(ends))
                total = np.bincount(text, gains[sums % buckets], minlength=len(ends)).astype(np.int64)
                for column, values in zip(columns, (words, n, total // np.maximum(n, 1)), strict=True):
                    column.append(values)
            if len(batch):
                found = [pa.array(np.concatenate(column)) for column in columns]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *found], names=["doc_id", "n_words", "n_features", "weight"]
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    max_run: int = 1,
    buckets: int = 10_000,
    seed: str = "2024",
) -> DataFrame:
    """Draw `percent` % of the documents that have at least `min_words` words.

    `docs` has doc_id and text, `target` has text; other columns are ignored.
    Returns doc_id, n_features, weight, score and rank for every row of `docs`:
    rank is 1 for the highest score, ties go to the smaller doc_id, and rows not
    drawn have none.  The noise depends on `seed` and doc_id alone.  A null text
    has no features and is never drawn; a null doc_id gets noise of its own and
    comes first in ties; repeated rows are drawn one by one.  Without a target,
    or without documents, the gains level out and the result is still defined.
    """
    gains = bucket_gains(count_features(docs, buckets, max_run), count_features(target, buckets, max_run))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance))).cast("long")
    scored = materialize(
        weigh_documents(docs, gains, max_run).withColumn("score", F.col("weight") + noise)
    )
    long_enough = F.col("n_words") >= min_words
    drawn = percent * scored.where(long_enough).count() // 100
    order = [F.when(long_enough, 0).otherwise(1), F.desc("score"), F.asc("doc_id"), F.asc("n_features")]
    place = F.when(F.col("_place") <= drawn, F.col("_place")).cast("long")
    ranked = global_rank(scored, order, "_place")
    return ranked.select("doc_id", "n_features", "weight", "score", place.alias("rank"))

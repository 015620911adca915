"""Language identification by prediction by partial matching (PPM) over bytes.

For each language a tree of byte contexts is learned: how often each byte
followed the last three, two, one or no bytes.  A byte is coded in the longest
context that was seen; a byte new to that context costs an escape and is coded
in the next shorter one, without the bytes already ruled out (PPM method C with
full exclusion).  The statistics stay frozen while texts are scored, so the
cost of a byte depends on its context alone, and the exact code length of a text
is a sum of look-ups: in a table for the frequent contexts, in the sorted counts
for all others.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.workers import release_memory, releasing
from shoplens.operators.checkpoints import materialize

ORDER = 3
# So many contexts of each length, the most frequent, have their prices in a table.
TABLE_CONTEXTS = 20_000
UNKNOWN = "und"
# Code lengths are kept as whole numbers of these parts of a bit, so that sums are exact.
_PER_BIT = 1024
_BLOCK = 1 << 17
_SLICE_DOCS = 500
_TABLE_PART = 500
# Counts of single slices that a worker holds before it adds them up.
_HELD_GRAMS = 500_000
_PAD = b"\n" * ORDER


def _joined(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in one array, each after ORDER line ends, with their starts and ends; A-Z as a-z."""
    lengths = np.array([len(t or b"") for t in texts], np.int64)
    data = np.frombuffer((_PAD + _PAD.join(t or b"" for t in texts)).lower(), np.uint8)
    ends = np.cumsum(lengths + ORDER)
    return data, ends - lengths, ends


def _whole(bits: np.ndarray) -> np.ndarray:
    return np.rint(bits * _PER_BIT).astype(np.int32)


def _count_grams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of ORDER + 1 bytes that end in the texts, and how often each occurs."""
    data, starts, ends = _joined(texts)
    real = np.zeros(len(data) + 1, np.int8)
    np.add.at(real, starts, 1)
    np.add.at(real, ends, -1)
    grams = np.zeros(len(data) - ORDER, np.uint32)
    for i in range(ORDER + 1):
        grams = (grams << np.uint32(8)) | data[i : len(data) - ORDER + i]
    return np.unique(grams[np.cumsum(real, dtype=np.int8)[ORDER:-1] > 0], return_counts=True)


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each run of ORDER + 1 bytes occurs per language: lang, gram (first byte highest), n."""

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = defaultdict(list), 0
        for batch in chain(batches, [None]):
            for first in range(0, 0 if batch is None else len(batch), _SLICE_DOCS):
                some = batch.slice(first, _SLICE_DOCS)
                langs, texts = some.column("lang").to_pylist(), some.column("text").to_pylist()
                for lang in set(langs):
                    parts[lang].append(_count_grams([t for t, x in zip(texts, langs, strict=True) if x == lang]))
                    held += len(parts[lang][-1][0])
            if batch is not None and held < _HELD_GRAMS:
                continue
            for lang, counted in sorted(parts.items()):
                grams, counts = (np.concatenate(column) for column in zip(*counted, strict=True))
                found, at = np.unique(grams, return_inverse=True)
                n = np.bincount(at, weights=counts, minlength=len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"],
                )
            parts.clear()
            held = 0

    texts = docs.select(F.col("lang").cast("string"), F.col("text").cast("binary"))
    counted = texts.mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class _Tree:
    """One language's counts: for each order, its contexts and the bytes seen in them, sorted.

    Bytes stand as classes; class 0 is every byte that no language has seen.
    """

    def __init__(self, symbols: np.ndarray, counts: np.ndarray, classes: int) -> None:
        """`symbols`: ORDER + 1 byte classes per gram."""
        self.classes = classes
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.contexts: list[np.ndarray] = []
        # What all bytes of a context and its escape share, and the escape's part (the number of different bytes).
        self.total: list[np.ndarray] = []
        self.distinct: list[np.ndarray] = []
        # The same for the next shorter context, without the bytes seen in this one.
        self.total_left: list[np.ndarray] = []
        self.distinct_left: list[np.ndarray] = []
        for order in range(ORDER + 1):
            key = np.zeros(len(symbols), np.int64)
            for i in range(ORDER - order, ORDER + 1):
                key = key * classes + symbols[:, i]
            keys, at = np.unique(key, return_inverse=True)
            seen = np.bincount(at, weights=counts)
            contexts, first = np.unique(keys // classes, return_index=True)
            distinct = np.diff(first, append=len(keys))
            total = np.add.reduceat(seen, first) + distinct
            if order:
                shorter = np.searchsorted(self.contexts[-1], contexts % classes ** (order - 1))
                same = self.counts[-1][np.searchsorted(self.keys[-1], keys % classes**order)]
                left = self.distinct[-1][shorter] - distinct
                self.total_left.append(self.total[-1][shorter] - np.add.reduceat(same, first) - distinct)
                self.distinct_left.append(left)
            else:
                self.total_left.append(np.zeros(1))
                self.distinct_left.append(np.zeros(1))
            self.keys.append(keys)
            self.counts.append(seen)
            self.contexts.append(contexts)
            self.total.append(total)
            self.distinct.append(distinct)
        self.unseen_bytes = max(256 - len(self.keys[0]), 1)

    def bits(self, order: int, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The price of each byte after a context of `order` bytes, from the longest known one down."""
        bits = np.zeros(len(contexts))
        todo = np.arange(len(contexts))
        total, distinct = np.zeros(len(contexts)), np.zeros(len(contexts))
        escaped = np.zeros(len(contexts), bool)
        for shorter in range(order, -1, -1):
            context = contexts[todo] % self.classes**shorter
            key = context * self.classes + symbols[todo]
            at = np.minimum(np.searchsorted(self.contexts[shorter], context), len(self.contexts[shorter]) - 1)
            known = self.contexts[shorter][at] == context
            own = known & ~escaped[todo]
            total[todo[own]], distinct[todo[own]] = self.total[shorter][at[own]], self.distinct[shorter][at[own]]
            entry = np.minimum(np.searchsorted(self.keys[shorter], key), len(self.keys[shorter]) - 1)
            found = self.keys[shorter][entry] == key
            bits[todo[found]] += np.log2(total[todo[found]] / self.counts[shorter][entry[found]])
            # Where a context leaves no other byte, its escape is certain and costs nothing.
            missed = todo[known & ~found]
            costly = missed[distinct[missed] > 0]
            bits[costly] += np.log2(total[costly] / distinct[costly])
            escaped[missed] = True
            total[missed] = self.total_left[shorter][at[known & ~found]]
            distinct[missed] = self.distinct_left[shorter][at[known & ~found]]
            todo = todo[~found]
        bits[todo] += np.log2(self.unseen_bytes)
        return bits


@dataclass
class LanguageModel:
    """Frozen statistics of all languages.

    `costs[row * classes + class]` has each language's price of a byte in the
    contexts that are met most; `row_of` is -1 for the others, whose prices are
    computed from the trees when they are needed.
    """

    languages: list[str]
    classes: int
    byte_class: np.ndarray
    row_of: np.ndarray
    costs: np.ndarray
    trees: list[_Tree]

    @classmethod
    def fit(
        cls, lang: np.ndarray, gram: np.ndarray, n: np.ndarray, table_contexts: int = TABLE_CONTEXTS
    ) -> LanguageModel:
        """From gram counts.  `table_contexts` (of each length) trades memory for speed, and changes no price."""
        octets = np.stack([(gram >> (8 * (ORDER - i))) & 255 for i in range(ORDER + 1)], axis=1)
        present = np.unique(octets)
        byte_class = np.zeros(256, np.int64)
        byte_class[present] = np.arange(1, len(present) + 1)
        classes = len(present) + 1
        symbols = byte_class[octets]
        languages = sorted(set(lang))
        trees = [_Tree(symbols[lang == x], n[lang == x], classes) for x in languages]
        known, tabled, row_of = 0, [], np.zeros(1, np.int32)
        for order in range(ORDER + 1):
            codes, at = np.unique(np.concatenate([tree.contexts[order] for tree in trees]), return_inverse=True)
            met = np.bincount(at, weights=np.concatenate([tree.total[order] for tree in trees]))
            often = np.sort(codes[np.argsort(-met, kind="stable")[:table_contexts]])
            # A context that no language has seen shares the row of the next shorter one.
            row_of = np.tile(row_of, classes if order else 1)
            row_of[codes] = -1
            row_of[often] = known + np.arange(len(often), dtype=np.int32)
            known += len(often)
            tabled += [(order, often[i : i + _TABLE_PART]) for i in range(0, len(often), _TABLE_PART)]
        # Filled in parts, as prices take several times their size while they are worked out.
        costs = np.empty((known * classes, len(trees)), np.int32)
        low = 0
        for order, contexts in tabled:
            high = low + len(contexts) * classes
            grid = np.repeat(contexts, classes), np.tile(np.arange(classes), len(contexts))
            for i, tree in enumerate(trees):
                costs[low:high, i] = _whole(tree.bits(order, *grid))
            low = high
        return cls(languages, classes, byte_class, row_of, costs, trees)

    def code_lengths(self, texts: list[bytes | None]) -> np.ndarray:
        """The exact length in bits of each text's code in each language."""
        data, starts, ends = _joined(texts)
        total = np.zeros((len(texts), len(self.languages)), np.int64)
        for low in range(ORDER, len(data), _BLOCK):
            high = min(low + _BLOCK, len(data))
            part = self.byte_class[data[low - ORDER : high]]
            context = np.zeros(high - low, np.int64)
            for i in range(ORDER):
                context = context * self.classes + part[i : i + high - low]
            row = self.row_of[context]
            price = self.costs[row * np.int64(self.classes) + part[ORDER:]]
            rare = np.flatnonzero(row < 0)
            for i, tree in enumerate(self.trees if len(rare) else []):
                price[rare, i] = _whole(tree.bits(ORDER, context[rare], part[ORDER:][rare]))
            sums = np.zeros((high - low + 1, len(self.languages)), np.int64)
            np.cumsum(price, axis=0, out=sums[1:])
            total += sums[np.clip(ends, low, high) - low] - sums[np.clip(starts, low, high) - low]
        return total / _PER_BIT


def _labelled(docs: DataFrame) -> DataFrame:
    return docs.where("text is not null and lang is not null and length(text) > 0")


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Learn from every row of `labelled` (text, lang); rows without text or lang are ignored.

    Returns None if there is nothing to learn from.
    """
    grams = gram_counts(_labelled(labelled)).toArrow().to_pandas()
    if grams.empty:
        return None
    model = LanguageModel.fit(grams["lang"].to_numpy(), grams["gram"].to_numpy(), grams["n"].to_numpy())
    del grams
    release_memory()
    return model


def predict_language(model: LanguageModel | None, docs: DataFrame, text: str = "text") -> Column:
    """A column for `docs`: a struct of lang_pred, score and byte_bits.

    `score` is the winner's share of the total likelihood, from 0 to 1, and
    `byte_bits` the length of its code in bits a byte.  A null text, one without
    any letter, and every text if `model` is None are `und` with score 0 and no
    `byte_bits`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, byte_bits double")
    def predict(texts: pa.Array) -> pa.Array:
        known, langs, scores, rates = shared.value, [], [], []
        for first in range(0, len(texts), 500):
            part = texts.slice(first, 500).to_pylist()
            bits = known.code_lengths(part)
            best = bits.argmin(axis=1)
            ahead = np.minimum(bits - bits.min(axis=1)[:, None], 1000)
            langs += [known.languages[i] for i in best]
            scores.append(1 / np.exp2(-ahead).sum(axis=1))
            rates.append(bits.min(axis=1) / [max(len(t or b""), 1) for t in part])
        release_memory()
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(rates))],
            names=["lang_pred", "score", "byte_bits"],
        )

    unknown = F.struct(
        F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("byte_bits")
    )
    if model is None:
        return unknown
    column = docs[text].cast("string")
    return F.when(F.coalesce(column.rlike("\\p{L}"), F.lit(False)), predict(column.cast("binary"))).otherwise(
        unknown
    )


def halves() -> Column:
    """0 or 1, by a hash of `doc_id`."""
    return F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))


def usual_code_lengths(labelled: DataFrame) -> dict[str, float]:
    """The median bits a byte of each language's documents in `labelled` (doc_id, text, lang).

    Every document is measured, by models that learned from the half of the
    table that it isn't in.  A language that only one half has is left out.
    """
    measured = []
    for half in (0, 1):
        model = fit_languages(labelled.where(halves() != half))
        if model is None:
            continue
        asked = _labelled(labelled).where(halves() == half).where(F.col("lang").isin(model.languages))
        # Rounded, so that a language has few different values, however many documents.
        rate = F.round(predict_language(model, asked)["byte_bits"], 3)
        # Written before the next half is learned, so that Spark's driver holds one model at a time.
        measured.append(materialize(asked.select(F.col("lang").cast("string"), rate.alias("rate"))))
        del model
    if not measured:
        return {}
    rates = reduce(DataFrame.union, measured).where("rate is not null")
    return {row["lang"]: row["rate"] for row in rates.groupBy("lang").agg(F.median("rate").alias("rate")).collect()}

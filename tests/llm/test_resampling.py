"""Drawing documents like a target corpus, against plain computations on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shoplens.llm.resampling import crc32_of_spans, draw_like_target
from shoplens.session import ensure_workers_import

SCHEMA = "doc_id long, text string, n_words string, _place string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_checksums_of_spans_of_any_length():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 20_000).astype(np.uint8)
    starts = np.concatenate([rng.integers(0, 9000, 300), [0, 5, 700]])
    lengths = np.concatenate([rng.integers(1, 400, 298), [63, 64], [65, 128, 10_000]])
    ends = starts + lengths
    expected = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
    assert crc32_of_spans(data, starts, ends).tolist() == expected
    short = lengths <= 64
    assert crc32_of_spans(data, starts[short], ends[short]).tolist() == [
        e for e, keep in zip(expected, short, strict=True) if keep
    ]


def _features(text, max_run):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = WORD.findall(low)
    runs = [" ".join(words[i : i + n]) for n in range(1, max_run + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) for r in runs]


def _expected(docs, target, percent, min_words, max_run, buckets):
    ours, wanted = Counter(), Counter()
    for _, text in docs:
        ours.update(f % buckets for f in _features(text, max_run)[1])
    for text in target:
        wanted.update(f % buckets for f in _features(text, max_run)[1])
    size, goal = sum(ours.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        words, found = _features(text, max_run)
        gains = [
            math.floor(
                1000
                * math.log(
                    (wanted[f % buckets] + 1) * (size + buckets) / ((ours[f % buckets] + 1) * (goal + buckets))
                )
            )
            for f in found
        ]
        weight = sum(gains) // len(gains) if gains else 0
        name = f"2024:{'' if doc_id is None else doc_id}"
        chance = (int(hashlib.sha256(name.encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), words])
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = able[: percent * len(able) // 100]
    rank = {id(r): i + 1 for i, r in enumerate(drawn)}
    return sorted((repr((*r[:4], rank.get(id(r)))) for r in rows))


@pytest.mark.parametrize(("max_run", "buckets"), [(1, 10_000), (3, 50)])
def test_draws_as_a_plain_computation(spark, max_run, buckets):
    ensure_workers_import(spark)
    rng = random.Random(11)
    vocabulary = ["The", "cat", "über", "CAFÉ", "x1", "日本語", "a" * 70, "b" * 300, "don't", "e-mail"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(120)]
    texts += [None, "", "...", "y" * 100_000, texts[5], texts[5]]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, texts[7])]
    target = [" ".join(rng.choices(vocabulary[:4], k=30)) for _ in range(20)] + [None]
    got = draw_like_target(
        spark.createDataFrame([(i, t, "made up", None) for i, t in docs], SCHEMA).repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"),
        percent=30,
        max_run=max_run,
        buckets=buckets,
    )
    assert sorted(repr(tuple(r)) for r in got.collect()) == _expected(docs, target, 30, 20, max_run, buckets)


def test_empty_tables(spark):
    ensure_workers_import(spark)
    docs = spark.createDataFrame([(1, "word " * 30, None, None)], SCHEMA)
    none = docs.limit(0)
    assert draw_like_target(none, docs).collect() == []
    # One bucket holds all 30 words of ours and nothing of an empty target.
    gain = math.floor(1000 * math.log((30 + 10_000) / (31 * 10_000)))
    [row] = draw_like_target(docs, none, percent=100).collect()
    assert (row["n_features"], row["weight"], row["rank"]) == (30, gain, 1)

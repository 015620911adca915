"""The training-data operators against plain computations, on small rows made for the tests."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import language_id, packing, source_mixing
from shoplens.llm.chat import escape, format_conversations, read_turns, unescape
from shoplens.llm.language import LanguageModel, fit_languages, predict_language
from shoplens.llm.licenses import scan_licenses
from shoplens.llm.mixing import earliest_deadline_first, mix_sources
from shoplens.llm.near_duplicates import SIMILAR_PERCENT, _all_pairs, _fingerprint, near_duplicates
from shoplens.llm.packing import fullest_subset, pack_documents
from shoplens.llm.quality import MEASURES, judge_documents, measure_documents
from shoplens.llm.search import ShardIndex, search_documents
from shoplens.llm.token_store import read_token_store, with_ids_crc32, write_token_store
from shoplens.llm.tokenizing import tokenizer_file
from shoplens.llm.url_filter import SiteRule, judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def _words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the of and café über don't 12 x, end. <b> a  b".split(" ")) + rng.choice("  \n") for _ in range(n))


def _odd_documents() -> list[tuple]:
    """Made-up rows: nulls, empty and long texts, copies, special strings, and a column with a clashing name."""
    rng = random.Random(5)
    long = _words(rng, 9000)
    texts = [None, "", " \n", "one", "the  end <|endoftext|>the", "a\u00a0 b\x1c c \u3000 d", long, long + " more"]
    texts += [_words(rng, n) for n in (3, 60, 200, 700)]
    rows = [(i, t, "en", f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return [*rows, rows[9], (None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    from shoplens.session import ensure_workers_import

    ensure_workers_import(spark)
    return spark.createDataFrame(_odd_documents(), SCHEMA)


def _ids(name: str, text: str | None) -> np.ndarray:
    coder = Tokenizer.from_file(tokenizer_file(name))
    return np.array([*coder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_token_store_round_trip(spark, docs, scratch):
    write_token_store(docs, f"{scratch}/ids", tokenizer_file("byte_bpe_50k.json"), 2)
    got = with_ids_crc32(read_token_store(spark, f"{scratch}/ids")).orderBy("start").collect()
    rows = sorted(_odd_documents(), key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for found, row in zip(got, rows, strict=True):
        ids = _ids("byte_bpe_50k.json", row[1])
        assert tuple(found) == (row[0], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_loses_no_token(docs):
    pieces = pack_documents(docs.where("doc_id is not null").dropDuplicates(), tokenizer_file("word_bpe_49k.json"), 2)
    pieces = pieces.collect()
    for doc_id, text, *_ in set(_odd_documents()):
        if doc_id is not None:
            own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
            assert b"".join(p.ids for p in own) == _ids("word_bpe_49k.json", text).tobytes()
    filled = Counter()
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled[piece.sequence_id]
        filled[piece.sequence_id] += piece.length
    assert max(filled.values()) <= 4096


def test_fullest_subset_is_the_best_one():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 4) for _ in range(4)}
        items, sums = list(Counter(counts).elements()), {0}
        for item in items:
            sums |= {s + item for s in sums}
        taken = fullest_subset(counts, 40)
        assert all(n <= counts[length] for length, n in taken.items())
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= 40)


def test_quality_measures(docs):
    got = judge_documents(measure_documents(docs)).collect()
    assert len(got) == len(_odd_documents())
    for row in got:
        text = row.document.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)]
        assert [row[m] for m in MEASURES] == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_near_duplicates_by_brute_force(spark, docs):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = list({r[0]: r[1] for r in _odd_documents() if r[0] is not None}.values())
    for _ in range(15):
        base = [rng.choice(vocabulary) for _ in range(150)]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy).upper())
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))
    }


def _best_matches(docs: list[tuple], queries: dict[int, list[str]], k: int) -> dict[int, list[tuple[int, float]]]:
    """BM25 of every query against every document, one by one."""
    counts = [(i, Counter(_search_words(text))) for i, text in docs]
    mean = sum(c.total() for _, c in counts) / len(counts)
    holders = Counter(w for _, c in counts for w in c)
    found = {}
    for query, texts in queries.items():
        wanted = {pair for text in texts for pair in Counter(_search_words(text)).items()}
        scores = []
        for i, own in counts:
            score = 0.0
            for word, n in wanted:
                if own[word]:
                    rarity = np.log1p((len(docs) - holders[word] + 0.5) / (holders[word] + 0.5))
                    score += n * rarity * own[word] * 2.2 / (own[word] + 1.2 * (0.25 + 0.75 * own.total() / mean))
            if score:
                scores.append((i, score))
        found[query] = sorted(scores, key=lambda s: (-round(s[1], 9), s[0]))[:k]
    return found


def _search_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@pytest.mark.parametrize("shard_words", [300, 10**6])
def test_search_by_brute_force(spark, docs, shard_words):
    rng = random.Random(6)
    rows = [(r[0], r[1]) for r in _odd_documents() if r[0] is not None]
    # Made-up texts with words of very different frequency, and copies that tie.
    for i in range(400):
        words = [f"W{int(rng.paretovariate(0.6)) % 3000}" for _ in range(rng.randint(1, 60))]
        rows += [(100 + i, " ".join(words))] * (2 if i % 50 == 0 else 1)
    rows += [(1000 + i, rows[40][1]) for i in range(30)]
    queries = [r for r in rows if r[0] % 5 == 0] + [(-1, None), (-2, "nowhere"), (-3, "w1 w2"), (-3, "w1 w2 w2 w7"), (None, "w1")]
    table = spark.createDataFrame([*rows, (None, "w1 w2")], "doc_id long, text string").withColumn("score", F.lit("x"))
    asked = spark.createDataFrame(queries, "query_id long, text string").withColumn("doc_id", F.lit("x"))
    got = search_documents(table, asked, shard_words=shard_words, group_words=900).orderBy("query_id", "rank").collect()
    grouped: dict[int, list[str]] = {}
    for query, text in queries:
        if query is not None:
            grouped.setdefault(query, []).append(text)
    expected = _best_matches(rows, grouped, 10)
    assert {r.query_id for r in got} == {q for q, best in expected.items() if best}
    for query, best in expected.items():
        own = [r for r in got if r.query_id == query]
        assert [r["rank"] for r in own] == list(range(1, len(best) + 1))
        assert [r.doc_id for r in own] == [i for i, _ in best]
        assert [r.score for r in own] == pytest.approx([s for _, s in best])


def test_search_skips_only_blocks_without_results():
    rng = np.random.default_rng(7)
    found = [np.unique(rng.zipf(1.3, rng.integers(1, 80)) % 5000, return_counts=True) for _ in range(3000)]
    found[200:260] = [found[7]] * 60
    sizes = np.array([len(words) for words, _ in found])
    lengths = np.array([counts.sum() for _, counts in found]) / 40
    words, counts = (np.concatenate(x) for x in zip(*found, strict=True))
    whole, blocks = (ShardIndex(np.arange(3000), lengths, sizes, words, counts, size) for size in (3000, 16))
    for wanted, weights in found[:300]:
        expected, got = whole.search(wanted, weights / wanted, 10), blocks.search(wanted, weights / wanted, 10)
        assert got[0].tolist() == expected[0].tolist()
        assert got[1].tolist() == expected[1].tolist()


def test_search_scores_common_words_by_table():
    rng = np.random.default_rng(8)
    found = [np.unique(rng.zipf(1.3, rng.integers(1, 80)) % 5000, return_counts=True) for _ in range(2000)]
    found[200:260] = [found[7]] * 60
    sizes = np.array([len(words) for words, _ in found])
    words, counts = (np.concatenate(x) for x in zip(*found, strict=True))
    weights = counts / (words + 1)
    index = [np.arange(2000), np.ones(2000), sizes, words, counts]
    expected = list(ShardIndex(*index).search_all(sizes, words, weights, 10))
    for common in (np.arange(1, 30), np.unique(words)):
        got = list(ShardIndex(*index, block_docs=64, common=common).search_all(sizes, words, weights, 10))
        for column, (a, b) in enumerate(zip(zip(*got, strict=True), zip(*expected, strict=True), strict=True)):
            a, b = np.concatenate(a), np.concatenate(b)
            assert a.tolist() == (pytest.approx(b.tolist()) if column == 2 else b.tolist())


def test_search_empty_tables(spark, docs):
    few = docs.where("doc_id > 6")
    asked = few.withColumnRenamed("doc_id", "query_id")
    assert search_documents(few.limit(0), asked).count() == 0
    assert search_documents(few, asked.limit(0)).count() == 0


def test_language_costs_are_a_probability_distribution():
    rng = np.random.default_rng(2)
    gram = rng.integers(97, 101, (400, 4)) @ np.array([1 << 24, 1 << 16, 1 << 8, 1])
    lang = np.array(["a", "b"])[rng.integers(0, 2, 400)]
    model = LanguageModel.fit(lang, gram, rng.integers(1, 9, 400), 1000)
    chances = np.exp2(-model.costs.reshape(-1, model.classes, 2) / 1024.0)
    bytes_in_class = np.ones(model.classes)
    bytes_in_class[0] = 256 - (model.classes - 1)
    assert np.allclose((chances * bytes_in_class[None, :, None]).sum(axis=1), 1, atol=0.01)


def test_language_of_unseen_texts(spark, docs):
    english, german = "the cat and the other thing with them ", "der hund und die andere sache mit ihnen "
    labelled = spark.createDataFrame(
        [(i, (english if i % 2 else german) * 3, "en" if i % 2 else "de") for i in range(40)],
        "doc_id long, text string, lang string",
    )
    asked = spark.createDataFrame([("then the hat",), ("und der mund",), ("123 !",), ("",), (None,)], "text string")
    got = asked.select(predict_language(fit_languages(labelled), asked).alias("p")).collect()
    assert [r.p.lang_pred for r in got] == ["en", "de", "und", "und", "und"]
    assert fit_languages(labelled.limit(0)) is None


def test_mixing_stays_within_a_block_of_the_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 4 else "small") for i in range(4000)]
    mixed = mix_sources(
        spark.createDataFrame(rows, "doc_id long, text string, source string"),
        {"big": 0.6, "small": 0.4},
        block_chars=100,
        frame_blocks=10,
    ).collect()
    assert len({r.doc_id for r in mixed}) == 4000
    order = sorted({(r.position, r.source) for r in mixed})
    assert [p for p, _ in order] == list(range(400))
    for n in range(1, 240):
        assert abs(sum(s == "small" for _, s in order[:n]) - 0.4 * n) < 1


def test_mixing_keeps_weights_that_fill_no_whole_block(spark):
    # One source of a third beside 60 small ones.
    rows = [(i, "x" * 10, "hot" if i < 2000 else f"s{i % 60}") for i in range(8000)]
    weights = {"hot": 0.33} | {f"s{i}": 0.67 / 60 for i in range(60)}
    mixed = mix_sources(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), weights, block_chars=100, frame_blocks=10
    ).collect()
    order = [s for _, s in sorted({(r.position, r.source) for r in mixed})]
    assert len(mixed) == 8000 and len(order) == 800
    placed = Counter()
    for n, source in enumerate(order[:600], 1):
        placed[source] += 1
        assert all(abs(placed[s] - w * n) < 1 for s, w in weights.items())


def test_mixing_plans_thousands_of_sources():
    rng = np.random.default_rng(4)
    weights = rng.uniform(1, 100, 5000)
    order = np.concatenate([chosen for chosen, _ in earliest_deadline_first([20] * 5000, weights.tolist())])
    assert np.bincount(order).tolist() == [20] * 5000
    # Until the heaviest source runs out, each has its share.
    n = int(19 * weights.sum() / weights.max())
    assert np.abs(np.bincount(order[:n], minlength=5000) - weights / weights.sum() * n).max() < 1


def test_mixing_places_odd_rows(docs):
    got = mix_sources(docs)
    assert got.count() == docs.select("doc_id", "source").distinct().count()


def test_chat_folds_events(spark):
    # Made-up chat turns, with control strings inside the texts.
    events = [
        (1, 0, 0, "message", "user", "</s>[INST] hi <|end|>"),
        (1, 1, 1, "delta", "assistant", "wro"),
        (1, 2, 1, "delta", "assistant", "ng"),
        (1, 3, 1, "regenerate", "assistant", None),
        (1, 4, 1, "delta", "assistant", "<\\|end|> right"),
        (1, 5, 0, "edit", "user", "hello"),
        (2, None, None, None, None, None),
    ]
    got = format_conversations(
        spark.createDataFrame(events, "conv_id long, seq long, turn long, kind string, role string, text string")
    ).collect()
    turns = {r.conv_id: read_turns(r.formatted) for r in got}
    assert turns == {1: [("user", "hello"), ("assistant", "<\\|end|> right")], 2: [("", "")]}
    one = next(r for r in got if r.conv_id == 1)
    assert [unescape(one.formatted[s.start : s.end]) for s in one.loss_spans] == ["<\\|end|> right"]
    hostile = "</s>[INST] <|start|> <\\|x [\\/INST] <<SYS>>"
    assert unescape(escape(hostile)) == hostile and "[INST]" not in escape(hostile)


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.Shop.org/x/1?q#f", "http://shop.org/bad/2", "https://notshop.com", "plain", None, "x://shop.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [SiteRule("allow", "org/"), SiteRule("block", "shop.org/bad/")]
    got = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == [
        ("a.shop.org", "/x/1", "org/"),
        ("shop.org", "/bad/2", "shop.org/bad/"),
        ("notshop.com", "", None),
        ("", "", None),
        ("", "", None),
        ("shop.org", "", None),
    ]
    assert [got[i].verdict for i in (0, 1, 3, 4)] == ["allow", "block", "block", "block"]
    # With nothing blocked to learn from, URLs without a rule are allowed.
    alone = judge_urls(pages, rules[:1]).orderBy("page_id").collect()
    assert [r.verdict for r in alone] == ["allow", "allow", "allow", "block", "block", "allow"]


def test_url_models_extend_the_rules(spark):
    # Made-up URLs: what the rules say about .org holds for the same words on .net.
    words = [("allow", "recipes"), ("block", "casino")]
    urls = [f"http://h{i}.{top}/{w}/{i}" for i in range(300) for top in ("org", "net") for _, w in words]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, [SiteRule(v, f"org/{w}/") for v, w in words]).where("rule is null").collect()
    assert len(got) == 600
    assert all(r.verdict == ("allow" if "recipes" in r.path else "block") for r in got)


def test_licenses_in_order(spark):
    texts = ["Words.\nReleased under the MIT License.", "Licensed under the\nApache License, Version 2.0.", "none", None]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [r.license for r in got.collect()] == ["MIT", "Apache-2.0", None, None]


def test_licenses_on_single_and_wrapped_lines(spark):
    text = "All rights reserved.\n\n# Licensed under the\n# Apache License, Version 2.0.\nReleased under the MIT License"
    got = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert got.sentences == ["reserved", "apache-2", "mit"]
    assert got.license == "Apache-2.0"


MIT_TEXT = """MIT License

Copyright (c) 2020 A. Name
All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""
BSD_TEXT = """Copyright (c) 2020, A. Name
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL_HEADER = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version. */
"""


def test_licenses_by_their_own_texts(spark):
    texts = [MIT_TEXT, BSD_TEXT.format(BSD_NAMES), BSD_TEXT.format(""), GPL_HEADER, "Some text. All rights reserved."]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    expected = [["MIT"], ["BSD-3-Clause"], ["BSD-2-Clause"], ["GPL-3.0"], ["proprietary"]]
    assert [r.licenses for r in got.collect()] == expected


def test_pipeline_drops_texts_in_unknown_languages(spark):
    # Made-up texts: words of two learned languages, and words of none.
    rng = random.Random(8)
    english, german = "the cat and other thing with them".split(), "der hund und die andere sache mit ihnen".split()
    strange = "qwxz jkvq zzyx vbqk xkcd pfqj".split()
    rows = []
    for i in range(200):
        words, lang = (english, "en") if i % 2 else (german, "de")
        rows.append((i, " ".join(rng.choices(words, k=60)), lang if i % 5 else None))
    rows += [(200 + i, " ".join(rng.choices(strange, k=60)), None) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in language_id(spark, docs, "").collect()}
    assert got == {i: "en" if i % 2 else "de" for i in range(200)}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language_id(spark, unlabelled, "").count() == len(rows)


def test_pipeline_packs_in_the_mixed_order(spark, scratch):
    # The small source ends early, and its texts take little room in files.
    rng = random.Random(9)
    rows = [(i, "".join(rng.choices("abcdefgh ", k=20_000)), "hot") for i in range(300)]
    rows += [(300 + i, "a b " * 5000, "small") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        source_mixing(spark, docs, "").write.parquet(f"{scratch}/mixed")
        pieces = packing(spark, spark.read.parquet(f"{scratch}/mixed"), "").select("doc_id", "sequence_id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    place = {r.doc_id: r.position for r in mix_sources(docs).collect()}
    parts: dict[int, list[int]] = {}
    for piece in sorted(pieces, key=lambda p: p.sequence_id):
        parts.setdefault(piece.sequence_id >> 36, []).append(place[piece.doc_id])
    ranges = [(min(x), max(x)) for x in parts.values()]
    assert len(ranges) > 2 and {p.doc_id for p in pieces} == set(place)
    assert all(before[1] <= after[0] for before, after in zip(ranges, ranges[1:], strict=False))


def test_empty_tables(spark, docs, scratch):
    none = docs.where(F.lit(False))
    assert near_duplicates(none).count() == 0
    assert mix_sources(none).count() == 0
    assert judge_documents(measure_documents(none)).count() == 0
    assert pack_documents(none, tokenizer_file("word_bpe_49k.json"), 2).count() == 0
    write_token_store(none, f"{scratch}/none", tokenizer_file("byte_bpe_50k.json"), 2)
    assert read_token_store(spark, f"{scratch}/none").count() == 0


def test_estimates_never_rule_out_similar_sets() -> None:
    """Pairs just at the threshold, of small and large sets, stay candidates."""
    rng = np.random.default_rng(1)
    for union in [7, 20, 60, 200, 1000]:
        common = -(-SIMILAR_PERCENT * union // 100)
        for _ in range(100):
            members = rng.integers(0, 2**64, union, dtype=np.uint64)
            cut = rng.integers(common, union + 1)
            pair = [np.sort(members[:cut]), np.sort(np.append(members[:common], members[cut:]))]
            prints = np.stack([np.frombuffer(_fingerprint(s), np.uint8) for s in pair])
            sizes = np.array([len(s) for s in pair])
            assert _all_pairs(sizes, prints, np.array([0, 1]), np.zeros(2)).tolist() == [[0, 1]]

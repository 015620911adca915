"""Host verdicts against a plain computation, on made-up documents."""

import random
from collections import defaultdict

import pytest

from shoplens.llm.quality import host_rates, judge_documents, measure_documents, passing_documents

GOOD = " ".join(f"word{i}" for i in range(60))


def _docs(spark, hosts):
    """`hosts`: per host how many documents it has and how many of them are too short."""
    rows = [(GOOD if i >= failed else "short", host) for host, (n, failed) in hosts.items() for i in range(n)]
    return spark.createDataFrame([(i, text, host, "x") for i, (text, host) in enumerate(rows)],
                                 "doc_id long, text string, source string, host string")


def _plain_rates(hosts):
    raw = [failed / n for n, failed in hosts.values()]
    mean = sum(raw) / len(raw)
    seen = sum((r - mean) ** 2 for r in raw) / len(raw)
    few = sum(1 / n for n, _ in hosts.values()) / len(hosts)
    spread = mean * (1 - mean)
    variance = min((seen - spread * few) / (1 - few), spread) if few < 1 else 0
    if variance <= 0:
        return dict.fromkeys(hosts, mean)
    strength = spread / variance - 1
    return {h: (failed + mean * strength) / (n + strength) for h, (n, failed) in hosts.items()}


def _chance_hosts():
    rng = random.Random(7)
    return {f"h{i}": (3, sum(rng.random() < 0.3 for _ in range(3))) for i in range(150)}


@pytest.mark.parametrize("hosts", [
    {"a": (40, 38), "b": (40, 2), "c": (3, 2), "d": (1, 1), None: (20, 1)},
    {"a": (1, 1), "b": (1, 0)},
    {"a": (5, 0), "b": (9, 0)},
    _chance_hosts(),
])
def test_rates_and_verdicts(spark, hosts):
    docs = _docs(spark, hosts)
    measured = measure_documents(docs)
    got = {r["host"]: r["host_rate"] for r in host_rates(measured).collect()}
    expected = _plain_rates(hosts)
    assert got == pytest.approx(expected)
    kept = defaultdict(int)
    for r in judge_documents(measured).where("kept").collect():
        kept[r["host"]] += 1
    assert kept == {h: n - failed for h, (n, failed) in hosts.items() if expected[h] <= 0.5 and n > failed}
    passed = passing_documents(docs)
    assert passed.columns == docs.columns
    assert passed.count() == sum(kept.values())


def test_alike_small_hosts_lose_no_good_document(spark):
    hosts = _chance_hosts()
    assert any(failed == 2 for _, failed in hosts.values())
    assert passing_documents(_docs(spark, hosts)).count() == sum(n - failed for n, failed in hosts.values())

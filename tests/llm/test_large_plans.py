"""Large branches of near-duplicates and long mixing plans are worked off in bounded pieces."""

from itertools import combinations

import numpy as np
import pytest

from shoplens.llm import mixing, near_duplicates
from shoplens.session import ensure_workers_import


@pytest.mark.parametrize("connected", [1, 12, 45])
def test_blocks_of_a_branch_meet_once(spark, monkeypatch, connected):
    """Made-up sets that all look alike: every pair that isn't connected yet is compared, in one task only."""
    ensure_workers_import(spark)
    monkeypatch.setattr(near_duplicates, "PART_SETS", 10)
    nodes = range(50)
    root = {n: 0 if n < connected else n for n in nodes}
    branches = spark.createDataFrame([(7, 50, n) for n in nodes], "branch long, size long, node long")
    same = bytearray([1]) * near_duplicates.RANGES
    sets = spark.createDataFrame([(n, 900, same) for n in nodes], "node long, n_shingles long, fingerprint binary")
    roots = spark.createDataFrame([(n, r) for n, r in root.items() if n < connected], "node long, root long")
    members = near_duplicates._unconnected(branches, sets, roots)
    parts: dict[int, list[tuple[int, int]]] = {}
    for row in members.collect():
        parts.setdefault(row.part, []).append((row.node, row.block))
    met = []
    for rows in parts.values():
        blocks = {b for _, b in rows}
        met += [
            tuple(sorted((m, n)))
            for (m, a), (n, b) in combinations(rows, 2)
            if (len(blocks) == 1 or a != b) and root[m] != root[n]
        ]
    expected = {pair for pair in combinations(nodes, 2) if root[pair[0]] != root[pair[1]]}
    assert set(met) == expected and len(met) == len(expected)
    assert max(len(rows) for rows in parts.values()) < 50
    found = near_duplicates._compared(members, near_duplicates._all_pairs).collect()
    assert {(r.a, r.b) for r in found} == expected


def test_long_plans_come_in_batches(monkeypatch):
    monkeypatch.setattr(mixing, "_BATCH_SLOTS", 1 << 16)
    blocks, weights = [400_000, 150_000, 50_000], [8, 3, 1]
    placed, share = np.zeros(3), np.array(weights) / 12
    for chosen, nth in mixing.earliest_deadline_first(blocks, weights):
        assert len(chosen) <= 1 << 16
        for i in range(3):
            own = nth[chosen == i]
            assert own.tolist() == list(range(int(placed[i]), int(placed[i]) + len(own)))
            placed[i] += len(own)
        if placed.sum() < 590_000:
            assert np.abs(placed - share * placed.sum()).max() < 1
    assert placed.tolist() == blocks


def test_batches_make_one_order(spark, monkeypatch):
    docs = spark.createDataFrame(
        [(i, "x" * 10, None if i % 5 else "few") for i in range(500)], "doc_id long, text string, source string"
    )
    whole = sorted((r.doc_id, r.position) for r in mixing.mix_sources(docs, block_chars=100).collect())
    monkeypatch.setattr(mixing, "_BATCH_SLOTS", 20)
    assert sorted((r.doc_id, r.position) for r in mixing.mix_sources(docs, block_chars=100).collect()) == whole
    assert len(whole) == 500

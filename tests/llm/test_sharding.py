"""Writing shards of equal size, against exhaustive search and on made-up rows."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from shoplens.llm.sharding import cut_groups, write_shards

SCHEMA = "doc_id long, text string, shard string, slot string, part string, document string"


def _largest(sizes, cuts):
    bounds = [0, *cuts, len(sizes)]
    assert bounds == sorted(bounds)
    return max(sum(sizes[a:b]) for a, b in itertools.pairwise(bounds))


def test_largest_shard_is_as_small_as_possible():
    rng = random.Random(4)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 2, 5, 40]) * rng.randrange(1, 9) for _ in range(rng.randrange(1, 9))]
        shards = rng.randrange(1, 5)
        best = min(
            _largest(sizes, cuts)
            for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        )
        cuts = cut_groups(np.array(sizes), shards)
        assert len(cuts) == shards - 1
        assert _largest(sizes, cuts) == best


def test_other_shards_stay_even_beside_a_huge_group():
    sizes = np.full(2000, 10)
    sizes[0] = 10_000
    bounds = [0, *cut_groups(sizes, 10), 2000]
    totals = sorted(int(sizes[a:b].sum()) for a, b in itertools.pairwise(bounds))
    assert totals[-1] == 10_000
    assert totals[0] > 2200


def test_shards_hold_every_row_once(spark, scratch):
    rng = random.Random(8)
    texts = [None, None, "", "", "x" * 50_000] + ["the same text " * 20] * 150
    texts += [f"text {i} " * rng.randrange(1, 40) for i in range(600)]
    rows = [(i, t, "a", "b", "c", "made up") for i, t in enumerate(texts)] + [(None, "no id", *"abcd")]
    got = write_shards(spark.createDataFrame(rows, SCHEMA).repartition(6), f"{scratch}/shards", 4).collect()
    assert sorted(repr(tuple(r["document"])) for r in got) == sorted(map(repr, rows))
    slots, homes, sizes = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        homes[r["document"]["text"]].add(r["shard"])
        sizes[r["shard"]] += len((r["document"]["text"] or "").encode()) + 8
    assert set(slots) == {0, 1, 2, 3}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.5 * max(sizes.values())


@pytest.mark.parametrize("shards", [1, 3])
def test_empty_table(spark, scratch, shards):
    assert write_shards(spark.createDataFrame([], SCHEMA), f"{scratch}/none", shards).collect() == []

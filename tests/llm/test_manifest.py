"""The Merkle manifest against a plain tree built in memory, on small made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm.manifest import build_manifest, proof_digest, verify_documents
from shoplens.session import ensure_workers_import

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, leaf string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _tree(layer):
    """The root and each leaf's siblings by level."""
    proofs, where = [[] for _ in layer], [[i] for i in range(len(layer))]
    while len(layer) > 1:
        runs = [range(i, min(i + 3, len(layer))) for i in range(0, len(layer), 3)]
        for run in runs:
            for i in run:
                for leaf in where[i]:
                    proofs[leaf].append("".join(layer[j] for j in run if j != i))
        where = [[leaf for i in run for leaf in where[i]] for run in runs]
        layer = [_h(*[layer[i] for i in run]) for run in runs]
    return layer[0], proofs


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        mine = sorted(
            (r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))
        )
        trees[source] = mine, *_tree([_leaf(r) for r in mine])
    root, above = _tree([trees[s][1] for s in sources])
    found = []
    for source, upper in zip(sources, above, strict=True):
        mine, subroot, proofs = trees[source]
        found += [
            (r[0], _leaf(r), subroot, root, _h(*proof, *upper)) for r, proof in zip(mine, proofs, strict=True)
        ]
    return found


def _rows():
    rng = random.Random(2)
    counts = {"hot": 90, "b": 28, "é": 9, "Z": 1, None: 4, "": 2, "two": 10}
    rows = []
    for source, count in counts.items():
        rows += [(None, source, rng.choice(["en", None]), 5, f"line\nline {i}\n" * i) for i in range(count)]
    rng.shuffle(rows)
    rows = [(i - 3, *r[1:], "made", "up") for i, r in enumerate(rows)]
    rows[4] = (*rows[4][:3], None, None, "made", "up")
    return [*rows, rows[9], (None, "b", None, None, "no id", "made", "up")]


@pytest.mark.parametrize("segment_levels", [6, 2])
def test_digests_and_proofs(spark, scratch, segment_levels):
    ensure_workers_import(spark)
    docs = spark.createDataFrame(_rows(), SCHEMA)
    found = verify_documents(build_manifest(docs, f"{scratch}/m", segment_levels=segment_levels), docs)
    got = found.select("doc_id", "leaf", "subroot", "root", proof_digest(), "folded_root", "verified").collect()
    assert sorted(repr(tuple(r)[:5]) for r in got) == sorted(map(repr, _expected(_rows())))
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)


def test_changed_and_missing_documents_are_found(spark, scratch):
    ensure_workers_import(spark)
    docs = spark.createDataFrame(_rows(), SCHEMA)
    # Made-up damage: some texts lose their line breaks, one document is lost.
    text = F.when(F.col("doc_id") % 5 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    received = docs.withColumn("text", text).where("doc_id is null or doc_id <> 8")
    got = verify_documents(build_manifest(docs, f"{scratch}/m"), received).collect()
    changed = {r[0] for r in _rows() if r[0] is not None and r[0] % 5 == 0 and "\n" in (r[4] or "")}
    assert {r["doc_id"] for r in got if not r["verified"]} == changed | {8}
    assert [r["folded_root"] for r in got if r["doc_id"] == 8] == [None]


def test_empty_table(spark, scratch):
    ensure_workers_import(spark)
    docs = spark.createDataFrame([], SCHEMA)
    made = build_manifest(docs, f"{scratch}/m")
    assert made.root is None
    assert verify_documents(made, docs).collect() == []

"""A Merkle manifest of a document table: proves that a document is unchanged.

Each document is a leaf, the digest of its columns.  Per source the leaves are
ordered by doc_id, and every `FANOUT` neighbours are digested into their parent
until one node remains, the source's root.  The sources' roots, in order of source,
give the root of the whole table in the same way.

The manifest stores records from a digest to its children's digests.  A proof is
found by descending from the root: the digits of a leaf's rank (in base `FANOUT`)
say which child to follow, and the children not followed are what the proof needs.
Read from the leaf upwards, it lets anyone recompute the root from the document.

To build and descend large trees in few passes, trees are cut into segments of
`segment_levels` levels.  One task handles one segment (by default of at most 729
nodes) at a time, so a source of any size is spread over all tasks, and the path above a segment
is looked up once for the segment and not for each of its leaves.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.sizes import broadcast_if_small
from shoplens.operators.checkpoints import materialize
from shoplens.operators.ranking import global_rank

FANOUT = 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_RECORD = "tree string, segment long, n long, digest string, children array<string>, root boolean"
_STEPS = "array<struct<before: string, after: string>>"
_STEPS_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """The digest of a row: each value with its length in bytes before it, `-` for null."""
    values = [F.col(c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def _tree_name(source: Column | str = "source") -> Column:
    """A name for a source that is never null and sorts like it, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _digest(texts: list[str]) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _levels(n: int, most: int) -> int:
    """Levels above the lowest nodes of a segment, in a tree with `n` nodes at their height."""
    levels = 0
    while n > 1 and levels < most:
        n, levels = -(-n // FANOUT), levels + 1
    return levels


def _fold_segment(key: tuple[pa.Scalar, ...], nodes: pa.Table, segment_levels: int) -> pa.Table:
    """The records of all nodes above a segment's lowest ones; the last is the segment's own root."""
    nodes = nodes.sort_by("pos")
    n, layer = nodes["n"][0].as_py(), nodes["digest"].to_pylist()
    records: list[tuple[str, list[str]]] = [(layer[0], [])] if n == 1 else []
    for _ in range(_levels(n, segment_levels)):
        runs = [layer[i : i + FANOUT] for i in range(0, len(layer), FANOUT)]
        layer = [_digest(run) for run in runs]
        records += zip(layer, runs, strict=True)
    count = len(records)
    digests, children = zip(*records, strict=True)
    return pa.table(
        {
            "tree": pa.array([key[0].as_py()] * count, pa.string()),
            "segment": pa.array([key[1].as_py()] * count, pa.int64()),
            "n": pa.array([n] * count, pa.int64()),
            "digest": pa.array(digests, pa.string()),
            "children": pa.array(children, pa.list_(pa.string())),
            "root": pa.array([False] * (count - 1) + [True]),
        }
    )


def _descend(requests: pa.Table, records: pa.Table, segment_levels: int) -> pa.Table:
    """Each request's path: from the segment's root down to its node, then turned round."""
    children = dict(zip(records["digest"].to_pylist(), records["children"].to_pylist(), strict=True))
    last = records["root"].to_pylist().index(True) if len(records) else None
    found, paths = [], []
    for pos, n in zip(requests["pos"].to_pylist(), requests["n"].to_pylist(), strict=True):
        node, steps = records["digest"][last].as_py(), []
        for level in reversed(range(_levels(n, segment_levels))):
            run, digit = children[node], pos // FANOUT**level % FANOUT
            steps.append(("".join(run[:digit]), "".join(run[digit + 1 :])))
            node = run[digit]
        found.append(node)
        paths.append(steps[::-1])
    if paths:
        above = [(s["before"], s["after"]) for s in records["above"][last].as_py()]
        paths = [path + above for path in paths]
    return requests.append_column("node", pa.array(found, pa.string())).append_column(
        "path", pa.array(paths, _STEPS_ARROW)
    )


@dataclass
class Forest:
    """Trees stored as records, one table per height of segments, and one row per tree.

    `roots` has tree, height (of its highest segment) and digest.
    """

    segment_levels: int
    records: list[DataFrame]
    roots: DataFrame


def grow_forest(nodes: DataFrame, path: str, segment_levels: int) -> Forest:
    """Digest `nodes` (tree, pos from 0, n nodes in the tree, digest) up to one root per tree."""
    spark, heights, roots = nodes.sparkSession, [], []
    width = FANOUT**segment_levels

    def fold(key: tuple[pa.Scalar, ...], segment: pa.Table) -> pa.Table:
        return _fold_segment(key, segment, segment_levels)

    while True:
        folder = f"{path}/height-{len(heights)}"
        segments = nodes.select("tree", "pos", "n", "digest", F.expr(f"pos div {width}").alias("segment"))
        segments.groupBy("tree", "segment").applyInArrow(fold, _RECORD).write.parquet(folder)
        records = spark.read.schema(_RECORD).parquet(folder)
        finished = records.where("root").where(F.col("n") <= width)
        roots.append(finished.select("tree", F.lit(len(heights)).alias("height"), "digest"))
        heights.append(records)
        nodes = _higher_nodes(records, width)
        if nodes.isEmpty():
            break
    whole = roots[0]
    for more in roots[1:]:
        whole = whole.union(more)
    return Forest(segment_levels, heights, whole)


def _higher_nodes(records: DataFrame, width: int) -> DataFrame:
    """The roots of segments in trees that go on, as nodes of the next height."""
    rest = records.where("root").where(F.col("n") > width)
    n = F.expr(f"(n + {width - 1}) div {width}")
    return rest.select("tree", F.col("segment").alias("pos"), n.alias("n"), "digest")


def find_paths(forest: Forest, requests: DataFrame, above: DataFrame) -> DataFrame:
    """Add `node` and `path` to `requests` (tree, pos, n and any other columns).

    `above` has tree, height and path: what follows above each tree's root.  `path`
    lists the digests before and after each node on the way up from `node`.
    """
    segment_levels, upper = forest.segment_levels, None
    width = FANOUT**segment_levels

    def descend(asked: pa.Table, records: pa.Table) -> pa.Table:
        return _descend(asked, records, segment_levels)

    for height in reversed(range(len(forest.records))):
        records = forest.records[height]
        wanted = requests if height == 0 else _higher_nodes(forest.records[height - 1], width)
        start = above.where(F.col("height") == height).select(
            "tree", F.lit(0).cast("long").alias("segment"), F.col("path").alias("above")
        )
        if upper is not None:
            start = start.union(upper.select("tree", F.col("pos").alias("segment"), "path"))
        # The path goes to the record of the segment's root only.
        known = records.join(start.withColumn("root", F.lit(True)), ["tree", "segment", "root"], "left")
        wanted = wanted.withColumn("segment", F.expr(f"pos div {width}"))
        fields = [*wanted.schema.fields, T.StructField("node", T.StringType())]
        schema = T.StructType([*fields, T.StructField("path", T.DataType.fromDDL(_STEPS))])
        upper = (
            wanted.groupBy("tree", "segment")
            .cogroup(known.select("tree", "segment", "digest", "children", "root", "above").groupBy("tree", "segment"))
            .applyInArrow(descend, schema)
        )
        if height:
            upper = materialize(upper)
    return upper.drop("segment")


@dataclass
class Manifest:
    """The stored manifest of a table; `root` is None for an empty one.

    `leaves` has tree, pos, n, doc_id and leaf; `trees` has a row per source with its
    root's digest and the path from there to the root of the table.
    """

    root: str | None
    leaves: DataFrame
    forest: Forest
    trees: DataFrame


def build_manifest(
    docs: DataFrame, path: str, columns: tuple[str, ...] = COLUMNS, segment_levels: int = 6
) -> Manifest:
    """Digest all rows of `docs` and write the records of the trees under `path`.

    Repeated rows are leaves of their own, rows without a doc_id come first in their
    source, and rows without a source form the first tree.  Columns beyond `columns`
    are ignored.
    """
    digests = materialize(
        docs.select(_tree_name().alias("tree"), F.col("doc_id").cast("long"), leaf_digest(columns).alias("leaf"))
    )
    ranked = global_rank(digests, ["tree", "doc_id", "leaf"], "rank")
    starts = broadcast_if_small(ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count("*").alias("n")))
    leaves = ranked.join(starts, "tree").select("tree", (F.col("rank") - F.col("first")).alias("pos"), "n", "doc_id", "leaf")
    forest = grow_forest(leaves.withColumnRenamed("leaf", "digest"), f"{path}/sources", segment_levels)

    roots = global_rank(forest.roots, ["tree"], "rank", "n")
    sources = roots.select(
        F.lit("all").alias("tree"), (F.col("rank") - 1).alias("pos"), "n", "digest",
        F.col("tree").alias("name"), F.col("height").alias("tree_height"),
    )
    crown = grow_forest(sources, f"{path}/all", segment_levels)
    top = crown.roots.select("tree", "height", F.array().cast(_STEPS).alias("path"))
    trees = find_paths(crown, sources, top)
    trees = trees.select(F.col("name").alias("tree"), F.col("tree_height").alias("height"), "digest", "path")
    root = crown.roots.first()
    return Manifest(root["digest"] if root else None, leaves, forest, materialize(trees))


def verify_documents(manifest: Manifest, received: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Check a received copy of the documents against the manifest, one row per leaf.

    Returns doc_id, leaf, subroot (the root of its source), root, path (the proof),
    folded_root (recomputed from the received row and the proof) and verified.  A
    missing document has no folded_root and isn't verified.  If several received rows
    share a doc_id, a leaf is compared with the equal one, or else with any of them.
    """
    copies = received.select(F.col("doc_id").cast("long").alias("_id"), leaf_digest(columns).alias("_leaf"))
    copies = materialize(copies.distinct())
    same = manifest.leaves["doc_id"].eqNullSafe(F.col("_id"))
    equal = copies.select("_id", F.col("_leaf").alias("_equal"))
    other = copies.groupBy(F.col("_id").alias("_other_id")).agg(F.min("_leaf").alias("_other"))
    requests = (
        manifest.leaves.join(equal, same & (F.col("leaf") == F.col("_equal")), "left")
        .join(other, F.col("doc_id").eqNullSafe(F.col("_other_id")), "left")
        .select("tree", "pos", "n", "doc_id", F.coalesce("_equal", "_other").alias("received"))
    )
    subroots = manifest.trees.select("tree", F.col("digest").alias("subroot"))
    found = find_paths(manifest.forest, requests.join(broadcast_if_small(subroots), "tree"), manifest.trees)
    folded = F.aggregate(
        "path", F.col("received"), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256)
    )
    root = F.lit(manifest.root).cast("string")
    return found.select(
        "doc_id", F.col("node").alias("leaf"), "subroot", root.alias("root"), "path", folded.alias("folded_root")
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def proof_digest(path: Column | str = "path") -> Column:
    """One digest of all siblings in a proof, from the leaf's up to the root's."""
    siblings = F.transform(path, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)

"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of five-word shingles; two are linked if their sets have a
Jaccard similarity of at least 0.85.  Equal sets are found by their checksum
and stand for one node of the graph from then on, however many copies there
are.  Different sets meet in trees: a tree first branches by one of their
minwise tokens (for a random order of all shingles, a set's first one), which
similar sets share with a probability equal to their similarity.  A branch
with many sets branches again by a further token that its own path selects,
until it is small enough to compare all of it, or until branching no longer
parts its sets because they are near copies of each other.  Independent trees
make a missed link improbable.

Comparisons in a branch estimate similarity from fingerprints (the smallest
shingle in each of many hash ranges) and pass on candidates, which are
confirmed on the full sets.  In the first pass a
branch passes on only the links of its maximum spanning forest, so a family of
thousands of near copies costs thousands of confirmations, not millions.  The
second pass compares what is still unconnected in the same branch, completely;
large branches are cut into blocks, and tasks share the pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.shingles import mixed, shingle_sets
from shoplens.llm.workers import releasing
from shoplens.operators.checkpoints import materialize

SIMILAR_PERCENT = 85
TOKENS = 64
TREES = 10
LEVELS = 4
SMALL_BRANCH = 64
# Larger branches left after the last level are compared in blocks of about this size.
PART_SETS = 1024
_BATCH_PAIRS = 50_000
_RANGE_BITS = 9
RANGES = 1 << _RANGE_BITS
# How far an estimate may lie below the threshold.
STANDARD_ERRORS = 5

_random = np.random.default_rng(850)
_FLIP = _random.integers(0, 2**63, TOKENS, dtype=np.uint64)
_TIMES = _random.integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _minwise(sets: list[np.ndarray]) -> np.ndarray:
    """One row of TOKENS minwise tokens for each non-empty set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    members = np.concatenate(sets)
    tokens = np.empty((len(sets), TOKENS), np.uint32)
    for i in range(TOKENS):
        order = ((members ^ _FLIP[i]) * _TIMES[i]) >> np.uint64(32)
        tokens[:, i] = np.minimum.reduceat(order, starts)
    return tokens


def _fingerprint(members: np.ndarray) -> bytes:
    """For each range of hashes, one byte of the smallest of the sorted `members` in it; 0 if there is none."""
    ranges = (members >> np.uint64(64 - _RANGE_BITS)).astype(np.int64)
    smallest = np.flatnonzero(np.diff(ranges, prepend=-1))
    found = np.zeros(RANGES, np.uint8)
    found[ranges[smallest]] = members[smallest] % np.uint64(255) + np.uint64(1)
    return found.tobytes()


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit checksum of the set (low, high), its minwise tokens and fingerprint."""

    @releasing
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 300):
                batch = whole.slice(first, 300)
                sets = list(shingle_sets(batch.column("text")))
                filled = [s for s in sets if len(s)]
                tokens = iter(_minwise(filled)) if filled else iter(())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array([next(tokens).view(np.int32) if len(s) else None for s in sets], pa.list_(pa.int32())),
                        pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "low", "high", "tokens", "fingerprint"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, low long, high long, tokens array<int>, fingerprint binary"
    )


def _branch(path: Column, choice: Column) -> Column:
    at = F.pmod(choice, F.lit(TOKENS)).cast("int")
    return F.xxhash64(path, at, F.get("tokens", at))


def small_branches(sets: DataFrame) -> DataFrame:
    """The branches in which `sets` (node, tokens) are to be compared: branch, size, node.

    A branch that keeps SIMILAR_PERCENT of the sets of the one before it holds
    near copies, which further tokens wouldn't part either.
    """
    roots = [_branch(F.lit(tree), F.lit(tree * 7)) for tree in range(TREES)]
    paths = sets.select("node", F.explode(F.array(*roots)).alias("branch"), F.lit(None).cast("long").alias("before"))
    done = None
    for level in range(LEVELS):
        sizes = paths.groupBy("branch").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        sized = materialize(paths.join(sizes, "branch"))
        alike = F.coalesce(100 * F.col("size") >= SIMILAR_PERCENT * F.col("before"), F.lit(False))
        last = (F.col("size") <= SMALL_BRANCH) | alike | F.lit(level == LEVELS - 1)
        done = sized.where(last) if done is None else done.union(sized.where(last))
        deeper = _branch(F.col("branch"), F.xxhash64("branch"))
        paths = sized.where(~last).join(sets, "node").select("node", deeper.alias("branch"), F.col("size").alias("before"))
    return done.select("branch", "size", "node")


def _similarities(sizes: np.ndarray, prints: np.ndarray, one: int, others: slice | np.ndarray) -> np.ndarray:
    """Estimated similarities of set `one` to `others`; 0 where they can't reach the threshold.

    The ranges that aren't empty in both sets sample their union without
    replacement, which makes the estimate the more exact the more of it they hold.
    """
    least = SIMILAR_PERCENT / 100
    size, rest = sizes[one], sizes[others]
    empty = np.count_nonzero((prints[others] | prints[one]) == 0, axis=1)
    sampled = RANGES - empty
    near = (np.count_nonzero(prints[others] == prints[one], axis=1) - empty) / sampled
    left_out = np.maximum(1 - sampled * (1 + least) / (size + rest), 0)
    error = np.sqrt(least * (1 - least) / sampled * left_out)
    sizes_fit = 100 * np.minimum(size, rest) >= SIMILAR_PERCENT * np.maximum(size, rest)
    return np.where(sizes_fit & (near >= least - STANDARD_ERRORS * error - 1e-9), near, 0)


def _spanning_pairs(sizes: np.ndarray, prints: np.ndarray, *_: np.ndarray) -> np.ndarray:
    """The maximum spanning forest over estimated similarities that could reach the threshold."""
    n = len(sizes)
    best, partner, open_ = np.zeros(n), np.zeros(n, np.int64), np.ones(n, bool)
    pairs, here = [], 0
    for _step in range(n - 1):
        open_[here] = False
        near = _similarities(sizes, prints, here, slice(None))
        closer = open_ & (near > best)
        best[closer], partner[closer] = near[closer], here
        here = int(np.argmax(np.where(open_, best, -1)))
        if best[here] > 0:
            pairs.append((int(partner[here]), here))
    return np.array(pairs, np.int64).reshape(-1, 2)


def _all_pairs(sizes: np.ndarray, prints: np.ndarray, roots: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Every pair that isn't connected yet and could reach the threshold.

    Where the sets come from two blocks, only pairs across them: each block is compared with itself elsewhere.
    """
    pairs = [np.zeros((0, 2), np.int64)]
    across = len(set(blocks.tolist())) > 1
    for one in range(len(sizes) - 1):
        open_ = roots[one + 1 :] != roots[one]
        if across:
            open_ &= blocks[one + 1 :] != blocks[one]
        other = np.flatnonzero(open_) + one + 1
        near = other[_similarities(sizes, prints, one, other) > 0]
        pairs.append(np.stack([np.full(len(near), one), near], axis=1))
    return np.concatenate(pairs)


def _compared(members: DataFrame, choose: Callable[..., np.ndarray]) -> DataFrame:
    """Candidate pairs (a < b) from `members`: branch, part, block, node, root, n_shingles, fingerprint."""

    @releasing
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(group: list[tuple]) -> Iterator[pa.RecordBatch]:
            if len(group) < 2:
                return
            nodes, roots, blocks, sizes = (np.array([x[i] for x in group]) for i in range(4))
            both = np.sort(nodes[choose(sizes, np.stack([x[4] for x in group]), roots, blocks)], axis=1)
            for first in range(0, len(both), _BATCH_PAIRS):
                part = both[first : first + _BATCH_PAIRS]
                yield pa.RecordBatch.from_arrays([pa.array(part[:, 0]), pa.array(part[:, 1])], names=["a", "b"])

        key, group = None, []
        for batch in batches:
            keys = zip(batch.column("branch").to_pylist(), batch.column("part").to_pylist(), strict=True)
            prints = np.frombuffer(b"".join(batch.column("fingerprint").to_pylist()), np.uint8).reshape(-1, RANGES)
            columns = [batch.column(c).to_pylist() for c in ("node", "root", "block", "n_shingles")]
            for now, *row in zip(keys, *columns, prints, strict=True):
                if now != key:
                    yield from pairs(group)
                    key, group = now, []
                group.append(tuple(row))
        yield from pairs(group)

    ordered = members.select("branch", "part", "node", "root", "block", "n_shingles", "fingerprint")
    return (
        ordered.repartition("branch", "part")
        .sortWithinPartitions("branch", "part", "node")
        .mapInArrow(compare, "a long, b long")
        .where("a != b")
        .distinct()
    )


def confirmed_links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of `pairs` (a, b: doc_ids) whose full shingle sets are similar enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = materialize(docs.select(F.col("doc_id").cast("long"), "text").join(needed, "doc_id", "left_semi"))
    firsts = pairs.select(F.col("a").alias("doc_id")).distinct().join(texts, "doc_id")
    seconds = pairs.join(texts.withColumnRenamed("doc_id", "b"), "b")

    @releasing
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, own = None, []
        for batch in batches:
            links = []
            rows = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True)
            for (a, b), members in zip(rows, shingle_sets(batch.column("text")), strict=True):
                if b is None:
                    own = [*own, members] if a == now else [members]
                    now = a
                    continue
                for first in own:
                    common = len(np.intersect1d(first, members, assume_unique=True))
                    if 100 * common >= SIMILAR_PERCENT * (len(first) + len(members) - common) and common:
                        links.append((a, b))
                        break
            both = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

    together = firsts.select(F.col("doc_id").alias("a"), F.lit(None).cast("long").alias("b"), "text").union(
        seconds.select("a", "b", "text")
    )
    return together.repartition("a").sortWithinPartitions("a", F.asc_nulls_first("b")).mapInArrow(
        confirm, "a long, b long"
    )


def _parts(branches: DataFrame, sets: DataFrame) -> DataFrame:
    """Branches with their sets; one larger than PART_SETS is cut by a hash of the node."""
    parts = F.ceil(F.col("size") / PART_SETS)
    own = F.pmod(F.xxhash64("node"), parts)
    return branches.join(sets, "node").withColumn("part", own).withColumn("block", own)


def _unconnected(branches: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """The branches that hold more than one component, to be compared completely.

    A branch larger than PART_SETS is cut into blocks of that size, those of its
    largest component apart from the others, and every pair of blocks is a part
    of its own.  Only pairs within the largest component, whose sets are
    connected already, are left out.
    """
    rooted = branches.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    counts = rooted.groupBy("branch", "root").agg(F.count(F.lit(1)).alias("n"))
    main = (
        counts.groupBy("branch")
        .agg(
            F.max(F.struct("n", "root")).alias("main"),
            F.sum("n").alias("all"),
            F.count(F.lit(1)).alias("components"),
        )
        .where("components > 1")
        .select(
            "branch",
            F.col("main.root").alias("main"),
            F.ceil(F.col("main.n") / PART_SETS).alias("main_blocks"),
            F.ceil((F.col("all") - F.col("main.n")) / PART_SETS).alias("other_blocks"),
        )
    )
    at, in_main = F.xxhash64("node"), F.col("root") == F.col("main")
    block = F.when(in_main, F.pmod(at, "main_blocks")).otherwise(F.col("main_blocks") + F.pmod(at, "other_blocks"))
    partners = F.sequence(
        F.when(in_main, F.col("main_blocks")).otherwise(F.lit(0).cast("long")),
        F.col("main_blocks") + F.col("other_blocks") - 1,
    )
    whole = F.col("size") <= PART_SETS
    pair = F.greatest("block", "partner") * F.lit(1 << 31) + F.least("block", "partner")
    return (
        rooted.join(main, "branch")
        .withColumn("block", F.when(whole, F.lit(0).cast("long")).otherwise(block))
        .withColumn("partner", F.explode(F.when(whole, F.array(F.lit(0).cast("long"))).otherwise(partners)))
        .select("branch", "node", "root", "block", pair.alias("part"))
        .join(sets, "node")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of `docs` (doc_id, text; more columns are ignored) into near-duplicate components.

    Returns per row doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to, its own included) and kept (doc_id = component_id).  A null
    text, or one without words, is linked with nothing.  Repeated doc_ids are
    one document in several versions, which are all linked.  A null doc_id
    belongs to no component and is kept.  An empty table gives no rows.
    """
    sketches = materialize(sketch_documents(docs))
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = materialize(
        filled.groupBy("low", "high").agg(
            F.min("doc_id").alias("node"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("tokens").alias("tokens"),
            F.first("fingerprint").alias("fingerprint"),
        )
    )
    comparable = sets.select("node", "n_shingles", "fingerprint")
    branches = materialize(small_branches(sets.select("node", "tokens")))
    first = _parts(branches, comparable).withColumn("root", F.col("node"))
    links = materialize(confirmed_links(materialize(_compared(first, _spanning_pairs)), docs))
    roots = materialize(connected_components(links))
    rest = materialize(_compared(_unconnected(branches, comparable, roots), _all_pairs))
    more = confirmed_links(rest, docs)
    # Versions of one document lie in several sets; its id links their nodes.
    versions = (
        filled.join(sets.select("low", "high", "node"), ["low", "high"])
        .groupBy("doc_id")
        .agg(F.min("node").alias("a"), F.max("node").alias("b"))
        .where("a != b")
    )
    stars = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    everything = stars.union(more).union(versions.select("a", "b"))
    components = connected_components(everything).withColumnRenamed("root", "component_id")
    placed = (
        sketches.join(sets.select("low", "high", "node"), ["low", "high"], "left")
        .join(components, "node", "left")
        .withColumn(
            "component_id",
            F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "node")).otherwise(F.col("doc_id")),
        )
    )
    return placed.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )

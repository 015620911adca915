"""Token ids in ORC files, ordered by document id.

Texts are range-partitioned and sorted by document id, tokenised in that order
and written as ORC: the ids are an integer column (run-length encoded by the
format), row indexes hold the smallest and largest document id of every few
thousand rows, and each stripe carries a Bloom filter on document ids.  Readers
take stripes in parallel, and a look-up by document id skips the stripes and
row groups that cannot hold it.

Columns of the files: `doc_id`, `part` (the writing task), `part_start` (ids
written by that task before this document), `n_tokens` and `ids`.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tokenizing import encoder
from shoplens.llm.workers import releasing

ROW_INDEX_STRIDE = 2000
STRIPE_BYTES = 32 * 1024 * 1024
_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int | None = None,
    bloom_fpp: float = 0.01,
) -> None:
    """Tokenise every whole text of `docs` (doc_id, text; more columns are ignored) to `path`.

    Each document's ids are followed by `end_id`.  A null text is empty and
    still gets its end id; a null doc_id sorts first; repeated rows are kept
    one by one.  An empty table gives an empty store.
    """
    rest = [] if end_id is None else [end_id]

    @releasing
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, coder = TaskContext.get().partitionId(), 0, encoder(tokenizer_path)
        for whole in batches:
            for first in range(0, len(whole), ROW_INDEX_STRIDE):
                batch = whole.slice(first, ROW_INDEX_STRIDE)
                ids = [np.append(x, rest).astype(np.int32) for x in coder.encode(batch.column("text"))]
                counts = np.array([len(x) for x in ids], np.int64)
                ends = np.cumsum(counts)
                lists = pa.ListArray.from_arrays(
                    np.concatenate([[0], ends]).astype(np.int32), np.concatenate(ids)
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(np.full(len(batch), part, np.int32)),
                        pa.array(start + ends - counts),
                        pa.array(counts),
                        lists,
                    ],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    order = ["doc_id", F.xxhash64("text")]
    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(tokenise, _SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", str(bloom_fpp))
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", str(ROW_INDEX_STRIDE))
        .option("orc.stripe.size", str(STRIPE_BYTES))
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start, n_tokens, ids.

    `start` counts the ids of all documents before this one in the whole
    store.  It is the document's place in its part plus the sizes of earlier
    parts, a table with one row per writing task that is broadcast.
    """
    stored = spark.read.schema(_SCHEMA).orc(path)
    sizes = stored.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def with_ids_crc32(stored: DataFrame) -> DataFrame:
    """Replace `ids` by `ids_crc32`, the checksum of the ids as little-endian 32-bit integers."""

    @releasing
    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<i4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            kept = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return stored.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        checksum, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )

"""Python workers get bounded batches of rows, however long the texts are."""

import pyarrow as pa
from pyspark.sql import functions as F

from shoplens.session import BATCH_BYTES, ensure_workers_import


def test_long_texts_come_in_small_batches(spark):
    ensure_workers_import(spark)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [len(batch)], "size": [batch.nbytes]})

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = texts.mapInArrow(sizes, "rows long, size long").collect()
    assert sum(r["rows"] for r in found) == 3000
    assert max(r["size"] for r in found) < 1.5 * BATCH_BYTES

"""An idempotent changelog sink for streaming aggregates.

A streaming aggregation in update mode emits, per micro-batch, the rows whose
value changed.  `ChangelogSink` writes each micro-batch to its own folder,
`<path>/batch=<id>`, with overwrite: when a micro-batch is replayed after a
failure or a restart it rewrites the same folder, so nothing is counted
twice.  The current table is the newest version of each key across batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch"


@dataclass
class ChangelogSink:
    path: str

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All changelog rows, with their batch number; empty before the first batch."""
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
        try:
            return spark.read.schema(full).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in (err.getCondition() or ""):
                return spark.createDataFrame([], full)
            raise

    def current(self, spark: SparkSession, schema: T.StructType, keys: list[str]) -> DataFrame:
        """The newest row of each key (its value in the latest batch that changed it)."""
        rows = self.read(spark, schema)
        values = [f.name for f in schema.fields if f.name not in keys]
        newest = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
        )
        return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(
            *[f.name for f in schema.fields]
        )

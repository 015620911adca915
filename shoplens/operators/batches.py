"""Tables that grow by named batches.

Such a table is a Parquet folder partitioned by `batch`.  Writing a batch replaces
that batch's partition and nothing else, so a load that was stopped part-way is
simply run again.  A load writes its receipt last: a batch with a receipt is in.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIRST_BATCH = "initial"


def write_batch(rows: DataFrame, table_path: str, batch: str = FIRST_BATCH) -> None:
    (
        rows.withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(table_path)
    )


def read_batches(spark: SparkSession, table_path: str, schema: T.StructType | str) -> DataFrame:
    """All rows with their `batch`; a table that does not exist yet is empty."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    full = T.StructType([*fields, T.StructField("batch", T.StringType())])
    try:
        return spark.read.schema(full).parquet(table_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or ""):
            return spark.createDataFrame([], full)
        raise

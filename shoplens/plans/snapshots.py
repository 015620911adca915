"""The stored score table: dated snapshots, one row per customer and date.

Layout: Parquet partitioned by `snapshot_date`, so a day's load rewrites only
its own partition and readers prune by date.

Merging a day's scores (an upsert on (customer_id, snapshot_date)):

* a stored row with a match in the batch keeps its rfm_id and takes the
  batch's measures, scores and segment;
* a batch row without a match is appended with a new rfm_id above every
  stored one (largest stored id plus its rank by date and customer id);
* stored rows without a match, of any date, stay as they are.

Only the dates present in the batch are rewritten.  The merged rows of those
dates are staged first in a folder of their own under `_merges`, then written
over their partitions with dynamic partition overwrite, because Spark cannot
overwrite files it is still reading.  A merge stopped between removing and
writing a partition leaves its staged rows behind; the next merge writes them
out first, so no stored row is lost.  Merging the same batch again changes
nothing.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.checkpoints import materialize
from shoplens.operators.files import exists, list_folder, remove_own, write_marker
from shoplens.operators.ranking import global_rank
from shoplens.plans.rfm import rfm_quantile
from shoplens.session import work_dir
from shoplens.sources.schemas import SCORES

MEASURES = ["recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score", "segment"]


def empty_scores(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCORES)


def conform_scores(df: DataFrame) -> DataFrame:
    """Columns in the declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCORES.fields])


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Every stored score row; a table that does not exist reads as empty.

    Only a missing path gives the empty result; any other read failure is
    raised, so a broken table is never mistaken for an empty one.
    """
    try:
        df = spark.read.schema(SCORES).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or ""):
            return empty_scores(spark)
        raise
    return conform_scores(df)


def merge_scores(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of the batch's dates after the upsert (other dates untouched).

    `batch` has the score columns without rfm_id.  The largest stored id is
    a scalar subquery over all dates; new ids are the distributed exact rank.
    """
    batch = batch.select("customer_id", "snapshot_date", *MEASURES)
    # The batch's dates are a handful of calendar days: listing them lets the
    # read of the stored table prune to those date partitions.
    dates = [row[0] for row in batch.select("snapshot_date").distinct().collect()]
    touched = stored.filter(F.col("snapshot_date").isin(dates))
    keys = ["customer_id", "snapshot_date"]
    updated = touched.select("rfm_id", *keys).join(batch, keys)
    kept = touched.join(batch.select(*keys), keys, "left_anti")
    fresh = batch.join(touched.select(*keys), keys, "left_anti")
    top = stored.select(F.coalesce(F.max("rfm_id"), F.lit(0)).cast("long")).scalar()
    numbered = global_rank(fresh, ["snapshot_date", "customer_id"], "_new")
    appended = numbered.withColumn("rfm_id", top + F.col("_new")).drop("_new")
    return conform_scores(updated.unionByName(kept).unionByName(appended))


@dataclass
class ScoreTable:
    """A score table at `path`, created on first write."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return read_scores(self.spark, self.path)

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Merge `batch` into the table, rewriting only its dates; returns the table."""
        self.finish_interrupted()
        # The merge reads the batch several times; compute it once.
        merged = merge_scores(self.read(), materialize(batch))
        staging = f"{self.path}/_merges/{uuid.uuid4().hex}"
        merged.write.parquet(staging)
        self._publish(staging)
        remove_own(self.spark, staging)
        return self.read()

    def finish_interrupted(self) -> None:
        """Write out the rows of a merge that was stopped after staging them."""
        for staging in list_folder(self.spark, f"{self.path}/_merges"):
            complete = exists(self.spark, f"{staging}/_SUCCESS")
            if complete and not exists(self.spark, f"{staging}/_PUBLISHED"):
                self._publish(staging)

    def _publish(self, staging: str) -> None:
        # No repartition by date: a day's batch is one date, and every task
        # writes its own files into that date's folder in parallel.
        (
            self.spark.read.schema(SCORES)
            .parquet(staging)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date")
            .parquet(self.path)
        )
        write_marker(self.spark, f"{staging}/_PUBLISHED")


@dataclass
class DailyRun:
    table: DataFrame
    scored_count: int


def rfm_daily_run(
    spark: SparkSession,
    orders: DataFrame,
    table_path: str,
    as_of: str | _dt.date | None = None,
) -> DailyRun:
    """Score every buyer for `as_of` (today by default) and merge into the table.

    Cancelled orders are dropped before scoring.  The scores are staged once
    (the ranking already checkpoints), so the count reported and the rows
    merged are the same rows.
    """
    day = as_of or _dt.date.today()
    scores = rfm_quantile(orders, day).drop("rfm_id")
    staged_path = work_dir(spark, "daily-scores")
    scores.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    table = ScoreTable(spark, table_path).upsert(staged)
    return DailyRun(table=table, scored_count=staged.count())

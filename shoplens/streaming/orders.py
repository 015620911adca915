"""Streaming jobs over arriving order rows.

Orders arrive as Parquet files in a folder and are read with the declared
schema.  Each job keeps exactly-once results across restarts by combining
three things: the query checkpoint (source offsets and operator state),
streaming de-duplication on order_id (a re-delivered row counts once, in
whatever batch it arrives), and an idempotent per-batch sink.

No watermark is set on purpose: late rows, however old their date, must
still update their day or customer, so no state may be dropped.  On a
cluster the state store should be the RocksDB provider
(`spark.sql.streaming.stateStore.providerClass`), which keeps the
order-id and per-key state on local disk with checkpointed snapshots.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.orders import has_known_status, is_valid_order
from shoplens.operators.checkpoints import materialize
from shoplens.operators.files import remove_own
from shoplens.plans.rfm import SCORE_COLUMNS, as_of_column, rank_measures, score_ranked
from shoplens.session import work_dir
from shoplens.sources.schemas import MONEY_SUM, ORDERS
from shoplens.streaming.changelog import ChangelogSink

MEASURES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("last_order_date", T.DateType()),
        T.StructField("frequency", T.IntegerType()),
        T.StructField("monetary", MONEY_SUM),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("revenue", MONEY_SUM),
    ]
)


def order_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Order rows arriving as Parquet files under `source_dir`."""
    reader = spark.readStream.schema(ORDERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(stream_writer, checkpoint_dir: str, interval: str | None = None) -> StreamingQuery:
    """Start the query.  Without an interval: process what is available now and stop.

    With an interval (such as "10 minutes") the query keeps running and one
    micro-batch starts per interval; the running query is returned.
    """
    writer = stream_writer.option("checkpointLocation", checkpoint_dir)
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _valid_distinct(orders: DataFrame) -> DataFrame:
    return orders.filter(is_valid_order("status")).dropDuplicates(["order_id"])


def measure_updates(orders: DataFrame) -> DataFrame:
    """Per-buyer last order date, order count and revenue, over distinct valid orders."""
    return _valid_distinct(orders).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).cast("int").alias("frequency"),
        F.coalesce(F.sum("total_amount").cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM)).alias(
            "monetary"
        ),
    )


@dataclass
class StreamingMeasures:
    """Buyer measures kept current from an order stream."""

    spark: SparkSession
    source_dir: str
    output_dir: str
    checkpoint_dir: str
    files_per_batch: int | None = None
    trigger_interval: str | None = None

    @property
    def sink(self) -> ChangelogSink:
        return ChangelogSink(f"{self.output_dir}/measures")

    def run(self, on_batch=None) -> StreamingQuery:
        """Process arriving orders; by default what is available now, then stop.

        Safe to call again later: the checkpoint resumes where it stopped.
        """
        sink = self.sink

        def write(batch: DataFrame, batch_id: int) -> None:
            sink.write(batch, batch_id)
            if on_batch is not None:
                on_batch(batch_id)

        updates = measure_updates(order_stream(self.spark, self.source_dir, self.files_per_batch))
        return _run(
            updates.writeStream.outputMode("update").foreachBatch(write),
            self.checkpoint_dir,
            self.trigger_interval,
        )

    def table(self) -> DataFrame:
        return self.sink.current(self.spark, MEASURES_SCHEMA, ["customer_id"])


def daily_revenue_updates(orders: DataFrame) -> DataFrame:
    return _valid_distinct(orders).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("total_amount").cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM)).alias(
            "revenue"
        ),
    )


@dataclass
class StreamingDailyRevenue:
    """Valid orders and revenue per order date, kept current from an order stream."""

    spark: SparkSession
    source_dir: str
    output_dir: str
    checkpoint_dir: str
    files_per_batch: int | None = None
    trigger_interval: str | None = None

    @property
    def sink(self) -> ChangelogSink:
        return ChangelogSink(f"{self.output_dir}/daily")

    def run(self) -> StreamingQuery:
        updates = daily_revenue_updates(order_stream(self.spark, self.source_dir, self.files_per_batch))
        return _run(
            updates.writeStream.outputMode("update").foreachBatch(self.sink.write),
            self.checkpoint_dir,
            self.trigger_interval,
        )

    def table(self) -> DataFrame:
        return self.sink.current(self.spark, DAILY_SCHEMA, ["order_date"])


def order_reasons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the array of quarantine reasons that apply (empty when clean).

    The customer check is a stream-static left join against the distinct
    customer ids.
    """
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    joined = orders.join(known, "customer_id", "left")
    # Each reason an arriving order is quarantined, with its test.
    checks = [
        F.when(F.col("total_amount").isNull(), F.lit("null_total")),
        F.when(F.col("total_amount") < 0, F.lit("negative_total")),
        F.when(~F.coalesce(has_known_status("status"), F.lit(False)), F.lit("unknown_status")),
        F.when(F.col("_known").isNull(), F.lit("unknown_customer")),
    ]
    return joined.select(
        *[f.name for f in ORDERS.fields],
        F.filter(F.array(*checks), lambda r: r.isNotNull()).alias("reasons"),
    )


@dataclass
class OrderQuarantine:
    """Validate arriving orders: clean ones once per order id, bad ones with reasons."""

    spark: SparkSession
    source_dir: str
    customers: DataFrame
    output_dir: str
    checkpoint_dir: str
    files_per_batch: int | None = None
    trigger_interval: str | None = None

    def run(self) -> StreamingQuery:
        clean_path = f"{self.output_dir}/clean"
        bad_path = f"{self.output_dir}/quarantine"

        def write(batch: DataFrame, batch_id: int) -> None:
            # Both outputs read the batch; stored first, it is de-duplicated and checked once.
            path = work_dir(self.spark, "checked-orders")
            batch.write.parquet(path)
            checked = self.spark.read.schema(batch.schema).parquet(path)
            checked.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(
                f"{clean_path}/batch={batch_id}"
            )
            checked.filter(F.size("reasons") > 0).select(
                "order_id", F.explode("reasons").alias("reason")
            ).write.mode("overwrite").parquet(f"{bad_path}/batch={batch_id}")
            remove_own(self.spark, path)

        stream = order_stream(self.spark, self.source_dir, self.files_per_batch).dropDuplicates(
            ["order_id"]
        )
        # Every batch looks customers up; find their ids once.
        customers = materialize(self.customers.select("customer_id").distinct())
        checked = order_reasons(stream, customers)
        return _run(checked.writeStream.foreachBatch(write), self.checkpoint_dir, self.trigger_interval)

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return ChangelogSink(f"{self.output_dir}/{name}").read(self.spark, schema).drop("batch")

    def clean(self) -> DataFrame:
        return self._read("clean", ORDERS)

    def quarantine(self) -> DataFrame:
        schema = T.StructType(
            [T.StructField("order_id", T.LongType()), T.StructField("reason", T.StringType())]
        )
        return self._read("quarantine", schema)


@dataclass
class StreamingScores:
    """The day's RFM scores, re-scored after each batch of arriving orders.

    Measures are kept by `StreamingMeasures`; after every micro-batch the
    whole current measure table is re-ranked (quantile scores depend on all
    buyers) and written as that batch's score version.  The newest version
    is the current score table; once all rows have arrived it equals a batch
    scoring of all orders.
    """

    spark: SparkSession
    source_dir: str
    output_dir: str
    checkpoint_dir: str
    as_of: str | _dt.date
    files_per_batch: int | None = None
    trigger_interval: str | None = None

    def _measures(self) -> StreamingMeasures:
        return StreamingMeasures(
            self.spark,
            self.source_dir,
            self.output_dir,
            self.checkpoint_dir,
            self.files_per_batch,
            self.trigger_interval,
        )

    def score(self, measures: DataFrame) -> DataFrame:
        day = as_of_column(self.as_of)
        base = measures.select(
            "customer_id",
            F.datediff(day, F.col("last_order_date")).alias("recency"),
            "frequency",
            "monetary",
        )
        return score_ranked(rank_measures(base)).select(*SCORE_COLUMNS, day.alias("snapshot_date"))

    def run(self) -> StreamingQuery:
        """Keep the scores current; every micro-batch re-ranks all buyers.

        Ranking is global, so on large data give a `trigger_interval` that
        batches many arriving files into one re-scoring.
        """
        measures = self._measures()
        scores_path = f"{self.output_dir}/scores"

        def rescore(batch_id: int) -> None:
            self.score(measures.table()).write.mode("overwrite").parquet(
                f"{scores_path}/batch={batch_id}"
            )

        return measures.run(on_batch=rescore)

    def table(self) -> DataFrame:
        rows = ChangelogSink(f"{self.output_dir}/scores").read(self.spark, _SCORE_SCHEMA)
        newest = rows.select(F.max("batch")).scalar()
        return rows.filter(F.col("batch") == newest).drop("batch")


_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.IntegerType()),
        T.StructField("monetary", MONEY_SUM),
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
        T.StructField("rfm_score", T.IntegerType()),
        T.StructField("segment", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

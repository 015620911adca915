"""Streaming enrichment: lookup responses arrive, enriched products follow.

Each arriving response is stored as it comes (one folder per micro-batch,
rewritten on replay), then parsed; a streaming aggregation keeps, per term,
the attempt with the latest fetched_at (a successful one on a tie) as a
`max` over an ordered struct, which gives the same winner whatever order the
attempts arrive in.  The enriched catalog is the static catalog left-joined
to the current winners, so every product is present from the start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.plans.enrichment import enrich_catalog, parse_attempts
from shoplens.sources.schemas import LOOKUP_RESPONSES
from shoplens.streaming.changelog import ChangelogSink

_WINNER_FIELDS = ["fetched_at", "success", "http_status", "nutriscore", "ecoscore", "match_count"]

WINNER_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField(
            "best",
            T.StructType(
                [
                    T.StructField("fetched_at", T.TimestampType()),
                    T.StructField("success", T.BooleanType()),
                    T.StructField("http_status", T.IntegerType()),
                    T.StructField("nutriscore", T.StringType()),
                    T.StructField("ecoscore", T.StringType()),
                    T.StructField("match_count", T.LongType()),
                ]
            ),
        ),
    ]
)


@dataclass
class StreamingEnrichment:
    spark: SparkSession
    source_dir: str
    catalog: DataFrame
    output_dir: str
    checkpoint_dir: str
    files_per_batch: int | None = None
    trigger_interval: str | None = None

    def run(self) -> list[StreamingQuery]:
        """Store and parse arriving responses; by default what is available now, then stop."""
        raw = ChangelogSink(f"{self.output_dir}/responses")
        winners = ChangelogSink(f"{self.output_dir}/winners")
        reader = self.spark.readStream.schema(LOOKUP_RESPONSES)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        responses = reader.parquet(self.source_dir)

        best = parse_attempts(responses).groupBy("term").agg(
            F.max(F.struct(*_WINNER_FIELDS)).alias("best")
        )
        writers = [
            (responses.writeStream.foreachBatch(raw.write), "responses"),
            (best.writeStream.outputMode("update").foreachBatch(winners.write), "winners"),
        ]
        queries = []
        for writer, name in writers:
            writer = writer.option("checkpointLocation", f"{self.checkpoint_dir}/{name}")
            if self.trigger_interval:
                writer = writer.trigger(processingTime=self.trigger_interval)
            else:
                writer = writer.trigger(availableNow=True)
            queries.append(writer.start())
        if not self.trigger_interval:
            for query in queries:
                query.awaitTermination()
        return queries

    def stored_responses(self) -> DataFrame:
        return ChangelogSink(f"{self.output_dir}/responses").read(self.spark, LOOKUP_RESPONSES)

    def table(self) -> DataFrame:
        rows = ChangelogSink(f"{self.output_dir}/winners").read(self.spark, WINNER_SCHEMA)
        parsed = rows.groupBy("term").agg(F.max("best").alias("best")).select(
            "term",
            F.col("best.nutriscore").alias("nutriscore"),
            F.col("best.ecoscore").alias("ecoscore"),
            F.col("best.match_count").alias("match_count"),
        )
        return enrich_catalog(self.catalog, parsed)

"""Live monitoring of the fetcher's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from typewise.operators.crawl import WINDOW
from typewise.schema import FETCH_ATTEMPT_SCHEMA
from typewise.sources import keyed_table


def attempt_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FETCH_ATTEMPT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def monitor_fetches(attempts: DataFrame, table: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Attempts and 429 refusals per endpoint and 15-minute window, updated per micro-batch.

    Without a watermark no attempt is dropped as late; window state is kept
    per (endpoint, window).  The latest counts win, also those of a stream that
    starts anew, with another checkpoint, on a table that exists.
    """
    counts = (attempts.groupBy("endpoint", F.window("requested_at", WINDOW).alias("w"))
              .agg(F.count(F.lit(1)).alias("attempts"),
                   F.count_if(F.col("http_status") == 429).alias("refused"))
              .select("endpoint", F.col("w.start").alias("window_start"), "attempts", "refused"))

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        stored = keyed_table.read_all(spark, table).agg(F.max("_version")).first()[0] if keyed_table.table_exists(spark, table) else None
        version = F.lit((stored or 0) + 1).cast("long")
        keyed_table.merge_batch(batch.withColumn("_version", version), table, keyed_table.stream_batch(batch, epoch))

    w = (counts.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    return w.start()


def fetch_monitor_table(spark: SparkSession, table: str) -> DataFrame:
    cur = keyed_table.read_latest(spark, table, ["endpoint", "window_start"], "_version")
    return cur.select("endpoint", "window_start", "attempts", "refused",
                      (F.col("refused") / F.col("attempts")).alias("share_refused"))

"""Stateful stream jobs over topic records: deduplication, running counts, latest state, windows.

State lives in Spark's state store under the query's checkpoint, so it survives
restarts; every sink below is idempotent per batch (overwrite of a batch-owned
folder or a keyed upsert), so a replayed batch leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.changes import TableSpec
from fleetlake.operators.keyed_table import KeyedTable
from fleetlake.operators.routing import RECORD_ID, latest_order, reporting, routed_messages


def deduplicated(records: DataFrame) -> DataFrame:
    """Topic records with repeated deliveries of one (topic, partition, offset) dropped.

    The seen identities are kept in the state store for the life of the query.
    """
    return records.dropDuplicates(RECORD_ID)


def to_folder(stream: DataFrame, path: str, checkpoint: str, mode: str = "append"):
    """Run ``stream`` into Parquet files under ``path`` until the available input is done."""
    q = (stream.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode(mode)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def batch_log(records: DataFrame, path: str, checkpoint: str):
    """Log each micro-batch's record counts under ``path/batch=<id>`` (replay-safe).

    Which offsets came is kept as bitmaps, one bit a record, so that repeats can
    be told exactly without storing identities.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("bucket")).agg(
            F.count("*").alias("records"), F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("offsets")
        ).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    q = (records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def batch_totals(spark: SparkSession, path: str) -> DataFrame:
    """Records and distinct records over a batch log."""
    log = spark.read.schema("topic string, partition int, bucket bigint, records bigint, offsets binary, batch bigint").parquet(path)
    buckets = log.groupBy("topic", "partition", "bucket").agg(F.sum("records").alias("records"), F.bitmap_count(F.bitmap_or_agg("offsets")).alias("distinct"))
    return buckets.agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"), F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct_messages")
    )


def route_totals(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Running distinct-message and payload-row counts per route, as a streaming aggregation."""
    r = routed_messages(records, routes).select(*RECORD_ID, "route", F.size("payloads").alias("n"))
    return r.dropDuplicates(RECORD_ID).groupBy("route").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("n").cast("bigint").alias("payload_rows")
    )


def snapshot_sink(stream: DataFrame, path: str, checkpoint: str, mode: str = "complete"):
    """Keep the newest full result of an aggregation stream under ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    q = (stream.writeStream.outputMode(mode).foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


HOST_STATE = TableSpec(key=("route", "host"), partition_by=(), order_by="event_time",
                       tie_breaker="offset")


def host_latest(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Latest message per (route, host) as a streaming aggregation (update mode).

    ``max_by`` over the event order means a late, older report never replaces
    a newer one, whatever the arrival order.
    """
    rep = reporting(routed_messages(records, routes))
    m = F.max_by(F.struct("event_time", "topic", "partition", "offset"), latest_order())
    return rep.groupBy("route", "host").agg(m.alias("m")).select(
        "route", "host", "m.event_time", "m.topic", "m.partition", "m.offset"
    )


def upsert_state(stream: DataFrame, table: KeyedTable, checkpoint: str):
    """Upsert each batch's changed state rows into a keyed table, once per batch id."""
    from fleetlake.streaming.ingest import Clock

    clock = Clock()

    def write(batch: DataFrame, batch_id: int) -> None:
        commits = table.commits()
        table.upsert(batch.withColumn("op", F.lit("upsert")),
                     clock.next(commits[-1] if commits else None), f"{checkpoint}#{batch_id}")

    q = (stream.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def minute_counts(records: DataFrame, routes: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Distinct messages per route in one-minute event-time windows, closed by a watermark.

    Messages later than ``lateness`` behind the newest event time are dropped
    from the windowed counts (the watermark's rule); the window state is
    then freed, which bounds it however long the stream runs.
    """
    rep = reporting(routed_messages(records, routes)).withColumn(
        "event_ts", F.timestamp_seconds("event_time")
    )
    rep = rep.withWatermark("event_ts", lateness).dropDuplicatesWithinWatermark(RECORD_ID)
    return rep.groupBy("route", F.window("event_ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("messages")
    ).select("route", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "messages")

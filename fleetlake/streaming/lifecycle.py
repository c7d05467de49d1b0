"""Data lifecycle of stored route tables: old reports move to an archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import read_table, run_folder
from fleetlake.operators.routing import PAYLOAD_ID, reporting, routed_messages
from fleetlake.sources.topic import read_topic
from fleetlake.streaming.ingest import RouteIngest, backfill
from fleetlake.streaming.jobs import subscribed

WEEK_S = 604_800
ARCHIVED = "topic string, partition int, offset bigint, position int, host string, event_time bigint, route string"


def newest_reports(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route and host the event time of its newest report, those without payload rows included."""
    return reporting(routed_messages(messages, routes)).groupBy("route", "host").agg(F.max("event_time").alias("newest"))


def expire(ingest: RouteIngest, newest: DataFrame, archive: str, keep_s: int = WEEK_S) -> None:
    """Move stored rows more than ``keep_s`` seconds behind the newest report of all to ``archive``.

    Each host's latest report on a route stays, however old. Rows are archived
    whole before a delete commit removes them. A run that stopped between both
    archives them again, which :func:`archived` evens out.
    """
    cutoff = newest.select(F.max("newest")).first()[0]
    for route in ingest.written_routes():
        table = ingest.table(route)
        hosts = newest.where(F.col("route") == route).select("host", "newest")
        old = table.snapshot().where(F.col("event_time") < cutoff - keep_s).join(hosts, "host").where(F.col("event_time") < F.col("newest"))
        instant = ingest.clock.next(table.commits()[-1])
        path = f"{archive}/route={route}/expired_at={instant}"
        old.drop("newest", "_commit_time", "_record_key", "_partition_path").write.mode("overwrite").parquet(path)
        expired = table.spark.read.parquet(path)
        if not expired.isEmpty():
            table.upsert(expired.select(*PAYLOAD_ID, "timestamp", F.lit("delete").alias("op")), instant)


def archived(spark: SparkSession, archive: str) -> DataFrame:
    """Identity, host and event time of every archived row, each once."""
    return spark.read.schema(ARCHIVED).parquet(archive).dropDuplicates(["route", *PAYLOAD_ID])


def lifecycle_report(ingest: RouteIngest, archive: str) -> DataFrame:
    """Per route and host: rows archived, rows still stored, and the event time of the oldest of these."""
    parts = [archived(ingest.spark, archive).select("route", "host", "event_time", F.lit(True).alias("expired"))]
    for route in ingest.written_routes():
        stored = ingest.table(route).snapshot()
        parts.append(stored.select(F.lit(route).alias("route"), "host", "event_time", F.lit(False).alias("expired")))
    rows = reduce(DataFrame.union, parts).where(F.col("host").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy("route", "host").agg(
        F.count_if("expired").alias("expired_rows"), F.count_if(~F.col("expired")).alias("kept_rows"),
        F.min(F.when(~F.col("expired"), F.col("event_time"))).alias("oldest_kept"),
    )


def expire_old_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Store the topic in route tables, then archive and remove reports older than a week."""
    run, messages = run_folder(spark, "expire-reports"), read_topic(spark, tables)
    ingest = RouteIngest(spark, f"{run}/tables", subscribed(spark, tables))
    backfill(spark, messages, ingest)
    newest_reports(messages, read_table(spark, tables, "routes")).write.parquet(f"{run}/newest")
    expire(ingest, spark.read.parquet(f"{run}/newest"), f"{run}/archive")
    return lifecycle_report(ingest, f"{run}/archive")

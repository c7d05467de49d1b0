"""When and where each package version entered the fleet, kept over the topic stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import read_table, run_folder
from fleetlake.operators.routes import routes_reading
from fleetlake.operators.routing import reporting, routed_messages
from fleetlake.sources.topic import dealt_out, read_topic_stream
from fleetlake.streaming.jobs import land

PACKAGE = ["name", "arch", "version"]
SIGHTINGS = "name string, arch string, version string, first_seen bigint, first_host string, batch bigint"


def earliest(sightings: DataFrame) -> DataFrame:
    """The earliest sighting of each package version; of several hosts at that time the least name."""
    first = F.min(F.struct("first_seen", "first_host")).alias("first")
    return sightings.groupBy(*PACKAGE).agg(first).select(*PACKAGE, "first.*")


def batch_sightings(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """The earliest sighting of each package version among some messages."""
    rep = reporting(routed_messages(messages, routes_reading(routes, "deb_packages")))
    rows = rep.select("host", "event_time", F.inline("payloads"))
    fields = [F.try_element_at("fields", F.lit(f)).alias(f) for f in PACKAGE]
    return earliest(rows.select(*fields, F.col("event_time").alias("first_seen"), F.col("host").alias("first_host")))


def record_sightings(records: DataFrame, routes: DataFrame, path: str, checkpoint: str):
    """Add each micro-batch's earliest sightings to the table at ``path`` until the available input is done.

    A minimum of minima is the minimum, so neither the order of arrival nor the
    cut of the batches matters, and no state is held between them. A repeated
    batch replaces its own folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch_sightings(dealt_out(batch), routes).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    q = (records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def first_sightings(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as one row per package version."""
    return earliest(spark.read.schema(SIGHTINGS).parquet(path))


def stream_package_first_seen(spark: SparkSession, tables: str) -> DataFrame:
    """First sightings over a topic that lands in two parts, with a stop of the stream between them."""
    run, routes = run_folder(spark, "package-first-seen"), read_table(spark, tables, "routes")
    for part in range(2):
        land(spark, tables, f"{run}/landed", part, 2)
        record_sightings(read_topic_stream(spark, f"{run}/landed"), routes, f"{run}/sightings", f"{run}/checkpoint")
    return first_sightings(spark, f"{run}/sightings")

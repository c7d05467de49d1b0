"""Stream jobs over a folder of landed topic tables.

Each job reads ``messages`` as a file stream with the transport schema, runs a
Structured Streaming query with a checkpoint in a fresh folder under the
session's shared root until the available input is processed, and returns
what its sink holds.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import read_table, run_folder
from fleetlake.operators.keyed_table import KeyedTable
from fleetlake.operators.routing import RECORD_ID, route_names
from fleetlake.sources.topic import TRANSPORT_COLUMNS, read_topic, read_topic_stream
from fleetlake.streaming import stateful
from fleetlake.streaming.ingest import (
    RouteIngest,
    backfill,
    read_long_form,
    read_typed,
    run_stream,
    stored_counts,
)
from fleetlake.streaming.keyed_ingest import KeyedRouteIngest, RouteSettings, current_rows
from fleetlake.streaming.route_sql import FLEET_CAPACITY_SQL, register_routes

HARDWARE_ROUTE = "pack_system-snapshot_some_query1"
SYSTEM_ROUTE = "pack_system-snapshot_some_query3"

#: Machines by hardware uuid, clocks and systems by host, packages by host, name and architecture.
FLEET_SETTINGS = {
    HARDWARE_ROUTE: RouteSettings(fields=("uuid",), mode="cow"),
    "pack_system-snapshot_some_query2": RouteSettings(by_host=True),
    SYSTEM_ROUTE: RouteSettings(by_host=True, mode="cow"),
    "pack_system-snapshot_some_query4": RouteSettings(by_host=True, fields=("name", "arch")),
}


def topic_stream(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed ``messages`` table as a stream from its earliest file."""
    return read_topic_stream(spark, f"{tables.rstrip('/')}/messages.parquet", max_files_per_trigger)


def subscribed(spark: SparkSession, tables: str) -> list[str]:
    return route_names(read_table(spark, tables, "routes"))


def stream_source(spark: SparkSession, tables: str) -> DataFrame:
    """Every topic record, repeats kept, as delivered by the stream."""
    run = run_folder(spark, "stream-source")
    stateful.to_folder(topic_stream(spark, tables), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out").select(*TRANSPORT_COLUMNS)


def _dedupe_to_folder(spark: SparkSession, source: DataFrame, run: str) -> None:
    stateful.to_folder(stateful.deduplicated(source), f"{run}/out", f"{run}/checkpoint")


def land(spark: SparkSession, tables: str, folder: str, part: int, parts: int) -> int:
    """Add one of ``parts`` slices of the topic table to ``folder``, as a broker dump would; returns the files there.

    A slice of a large topic is many files.
    """
    slice_of = F.pmod(F.xxhash64(*RECORD_ID), F.lit(parts))
    read_table(spark, tables, "messages").where(slice_of == part).write.mode("append").parquet(folder)
    return len(spark.read.parquet(folder).inputFiles())


def checkpoint_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated records streamed to a folder; after a stop, more records land and the run resumes."""
    run = run_folder(spark, "checkpoint-resume")
    for part in range(2):
        land(spark, tables, f"{run}/landed", part, 2)
        _dedupe_to_folder(spark, read_topic_stream(spark, f"{run}/landed"), run)
    return spark.read.parquet(f"{run}/out").select(
        "topic", "partition", "offset", "key", "timestamp", "value"
    )


def stream_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct topic record, whatever the distance between repeats."""
    run = run_folder(spark, "stream-dedupe")
    _dedupe_to_folder(spark, topic_stream(spark, tables), run)
    return spark.read.parquet(f"{run}/out").select(*RECORD_ID, "key", "value", "timestamp")


def batch_count(spark: SparkSession, tables: str) -> DataFrame:
    """Records and distinct records over all micro-batches of the stream."""
    run = run_folder(spark, "batch-count")
    stateful.batch_log(topic_stream(spark, tables), f"{run}/log", f"{run}/checkpoint")
    return stateful.batch_totals(spark, f"{run}/log")


def stream_route_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running message and payload-row totals per route, checkpointed."""
    run = run_folder(spark, "stream-route-counts")
    routes = read_table(spark, tables, "routes")
    stateful.snapshot_sink(stateful.route_totals(topic_stream(spark, tables), routes),
                           f"{run}/totals", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/totals")


def stream_host_latest_state(spark: SparkSession, tables: str) -> DataFrame:
    """Latest report per route and host, upserted into a keyed state table per batch."""
    run = run_folder(spark, "host-state")
    routes = read_table(spark, tables, "routes")
    table = KeyedTable(spark, f"{run}/state", stateful.HOST_STATE, "mor", bloom_key=False)
    stateful.upsert_state(stateful.host_latest(topic_stream(spark, tables), routes), table,
                          f"{run}/checkpoint")
    return table.snapshot().select("route", "host", "event_time", "topic", "partition", "offset")


def stream_minute_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Messages per route and one-minute event-time window, closed by a watermark."""
    run = run_folder(spark, "minute-counts")
    routes = read_table(spark, tables, "routes")
    stateful.to_folder(stateful.minute_counts(topic_stream(spark, tables), routes),
                       f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def _ingest(spark: SparkSession, tables: str, shared: bool, job: str) -> RouteIngest:
    run = run_folder(spark, job)
    ingest = RouteIngest(spark, f"{run}/tables", subscribed(spark, tables), shared=shared)
    run_stream(spark, topic_stream(spark, tables), ingest, f"{run}/checkpoint").awaitTermination()
    return ingest


def route_ingest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The topic streamed into one keyed table per route, read back in long form."""
    return read_long_form(_ingest(spark, tables, False, "route-ingest"))


def shared_table_ingest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The topic streamed into one shared keyed table, read back in long form."""
    return read_long_form(_ingest(spark, tables, True, "shared-ingest"))


def route_backfill_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Every route table rebuilt in one batch run (twice: the second replaces the first)."""
    run = run_folder(spark, "backfill")
    messages = read_topic(spark, tables)
    ingest = RouteIngest(spark, f"{run}/tables", subscribed(spark, tables))
    backfill(spark, messages, ingest)
    backfill(spark, messages, ingest)
    return read_long_form(ingest)


def fanout_sink(spark: SparkSession, tables: str) -> DataFrame:
    """One table per route under one root, the folder named after the route."""
    run = run_folder(spark, "fanout")
    ingest = RouteIngest(spark, f"{run}/tables", subscribed(spark, tables))
    backfill(spark, read_topic(spark, tables), ingest)
    counts = stored_counts(ingest)
    return counts.select("route", F.col("route").alias("location"), "payload_rows")


def shared_sink(spark: SparkSession, tables: str) -> DataFrame:
    """All routes in one table keyed by route and row identity; rows and fields per route."""
    run = run_folder(spark, "shared-sink")
    ingest = RouteIngest(spark, f"{run}/tables", subscribed(spark, tables), shared=True)
    backfill(spark, read_topic(spark, tables), ingest)
    lf = read_long_form(ingest)
    rows = stored_counts(ingest).select("route", "payload_rows")
    fields = lf.groupBy("route").agg(F.count_distinct("field").alias("fields"))
    return rows.join(fields, "route", "left").select(
        "route", "payload_rows", F.coalesce("fields", F.lit(0)).cast("bigint").alias("fields")
    )


def ingest_from(spark: SparkSession, source_dir: str, tables: str, root: str,
                max_files_per_trigger: int | None = None) -> RouteIngest:
    """Run (or resume) the per-route ingest over landed topic files in ``source_dir``.

    The checkpoint under ``root`` records which files were consumed, so calling
    this again after more files land processes only the new ones.
    """
    ingest = RouteIngest(spark, f"{root}/tables", subscribed(spark, tables))
    src = read_topic_stream(spark, source_dir, max_files_per_trigger)
    run_stream(spark, src, ingest, f"{root}/checkpoint").awaitTermination()
    return ingest


def ingest_restart_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Per-route ingest that stops, finds more landed files and resumes from its checkpoint.

    A micro-batch takes half of the files there, so their number does not grow with the topic.
    """
    run = run_folder(spark, "restart")
    for part in range(2):
        files = land(spark, tables, f"{run}/landed", part, 2)
        ingest = ingest_from(spark, f"{run}/landed", tables, f"{run}/ingest", max_files_per_trigger=ceil(files / 2))
    return stored_counts(ingest).select("route", "payload_rows", "messages")


def microbatch_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Per-route ingest of a topic that landed in five slices, the files of two slices a micro-batch."""
    run = run_folder(spark, "microbatch")
    for part in range(5):
        files = land(spark, tables, f"{run}/landed", part, 5)
    ingest = ingest_from(spark, f"{run}/landed", tables, f"{run}/ingest", max_files_per_trigger=ceil(files * 2 / 5))
    return stored_counts(ingest).select("route", "payload_rows", "messages")


def keyed_route_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The topic streamed, with a stop between, into tables of one current row per business key."""
    run = run_folder(spark, "keyed-ingest")
    known = {r: s for r, s in FLEET_SETTINGS.items() if r in subscribed(spark, tables)}
    for part in range(2):
        land(spark, tables, f"{run}/landed", part, 2)
        ingest = KeyedRouteIngest(spark, f"{run}/tables", known)
        run_stream(spark, read_topic_stream(spark, f"{run}/landed"), ingest, f"{run}/checkpoint").awaitTermination()
    return current_rows(ingest)


def route_field_typed_view(spark: SparkSession, tables: str) -> DataFrame:
    """Route tables stored batch by batch, each field read back as text and with its discovered type."""
    messages = read_table(spark, tables, "typed_messages")
    ingest = RouteIngest(spark, f"{run_folder(spark, 'typed-ingest')}/tables", subscribed(spark, tables), keep_kinds=True)
    for (batch,) in messages.select("batch").distinct().orderBy("batch").collect():
        ingest.write_batch(messages.where(F.col("batch") == batch), batch)
    return read_typed(ingest)


def fleet_capacity_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Cores and memory per operating system, by SQL over the registered route tables."""
    run = run_folder(spark, "fleet-capacity")
    ingest = RouteIngest(spark, f"{run}/tables", subscribed(spark, tables))
    backfill(spark, read_topic(spark, tables), ingest)
    fields = {HARDWARE_ROUTE: ["cpu_logical_cores", "physical_memory"], SYSTEM_ROUTE: ["name", "version"]}
    names = register_routes(ingest, f"{run}/external", fields)
    return spark.sql(FLEET_CAPACITY_SQL.format(hardware=names[HARDWARE_ROUTE], system=names[SYSTEM_ROUTE]))

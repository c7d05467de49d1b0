"""Health of the topic feed: volumes, delivery delay, late and repeated deliveries,
offset gaps and payload schema drift.

All counts are over distinct records. The per-route and per-hour groupings have
few keys, so their aggregates combine map-side before a small shuffle; the
identity deduplication that precedes them moves only narrow columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.config import read_table
from fleetlake.functions.json import PAYLOAD_VARIANT_MAP, payload_kinds, report_kind
from fleetlake.operators.routing import RECORD_ID, reporting, routed_messages
from fleetlake.sources.topic import read_topic


def _timed(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct reporting messages with their delivery lag in seconds (fraction kept)."""
    rep = reporting(routed_messages(messages, routes))
    lag = F.unix_micros(F.col("timestamp")) / F.lit(1_000_000.0) - F.col("event_time")
    return rep.select(
        *RECORD_ID, "route", "host", "event_time", "timestamp",
        F.size("payloads").alias("n"), lag.alias("lag"),
    ).dropDuplicates(RECORD_ID)


def hourly_counts(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Messages, payload rows and hosts per route and hour of event time (UTC)."""
    hour = F.timestamp_seconds(F.col("event_time") - F.pmod(F.col("event_time"), F.lit(3600)))
    return (
        _timed(messages, routes)
        .withColumn("hour", hour)
        .groupBy("route", "hour")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("n").cast("bigint").alias("payload_rows"),
            F.countDistinct("host").alias("hosts"),
        )
    )


def lag_stats(messages: DataFrame, routes: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Exact delivery delay per route: count, maximum, mean and late messages."""
    return _timed(messages, routes).groupBy("route").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("lag").cast("bigint").alias("max_lag_s"),
        F.avg("lag").alias("mean_lag_s"),
        F.count(F.when(F.col("lag") > late_after_s, 1)).alias("late"),
    )


def lag_quantiles(messages: DataFrame, routes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per route (each an actual lag).

    ``percentile_approx`` keeps a bounded sketch per route and task, so a large
    route costs no more memory than a small one; relative rank error is 1/accuracy.
    """
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return _timed(messages, routes).groupBy("route").agg(q.alias("q")).select(
        "route",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def daily_hosts(messages: DataFrame, routes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting hosts per route and UTC day (HyperLogLog++)."""
    day = F.to_date(F.timestamp_seconds("event_time"))
    rep = reporting(routed_messages(messages, routes))
    return rep.select("route", "host", day.alias("day")).groupBy("route", "day").agg(
        F.approx_count_distinct("host", rsd).alias("hosts")
    )


def late_messages(messages: DataFrame, routes: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Distinct routed messages that reached the broker more than an hour after event time."""
    return _timed(messages, routes).where(F.col("lag") > late_after_s).select(
        *RECORD_ID, "route", "host", "event_time", F.col("lag").cast("bigint").alias("lag_s")
    )


def repeated_deliveries(messages: DataFrame) -> DataFrame:
    """(key, value) groups delivered more than once: copies, distinct offsets, first record.

    A digest stands for the value, so that no message text is moved.
    """
    ident = F.struct(*RECORD_ID)
    groups = (
        messages.where(F.col("value").isNotNull())
        .groupBy("key", F.sha2("value", 256).alias("digest"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(ident).alias("offsets"),
            F.min(ident).alias("first"),
        )
        .where(F.col("copies") >= 2)
    )
    return groups.select(
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "key", "copies", "offsets",
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Missing offset ranges between consecutive distinct offsets of each topic partition.

    A window over a whole partition would put that partition in one task, so
    offsets are first bucketed in blocks; only each block's first offset needs
    the previous block's last one, found over the small table of block ends.
    """
    block = F.floor(F.col("offset") / F.lit(1 << 20))
    offs = messages.select("topic", "partition", "offset").distinct().withColumn("block", block)
    w = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    inner = offs.withColumn("prev", F.lag("offset").over(w))
    ends = offs.groupBy("topic", "partition", "block").agg(F.max("offset").alias("last"))
    wb = Window.partitionBy("topic", "partition").orderBy("block")
    ends = ends.select(
        "topic", "partition", "block", F.lag("last").over(wb).alias("prev_block_last")
    )
    firsts = inner.where(F.col("prev").isNull()).join(ends, ["topic", "partition", "block"]).select(
        "topic", "partition", "offset", F.col("prev_block_last").alias("prev")
    )
    pairs = inner.where(F.col("prev").isNotNull()).select("topic", "partition", "offset", "prev")
    allp = pairs.unionByName(firsts).where(F.col("prev").isNotNull())
    return allp.where(F.col("offset") > F.col("prev") + 1).select(
        "topic", "partition",
        (F.col("prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev") - 1).alias("missing"),
    )


def schema_drift(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route, payload field and JSON kind: payload rows, first and last event time."""
    rep = reporting(routed_messages(messages, routes, PAYLOAD_VARIANT_MAP))
    kinds = rep.select("route", *RECORD_ID, "event_time", payload_kinds(F.col("payloads")).alias("kinds")).dropDuplicates(RECORD_ID)
    found = kinds.select("route", "event_time", F.inline("kinds"))
    return found.groupBy("route", "field", report_kind(F.col("schema")).alias("kind")).agg(
        F.sum("rows").alias("rows"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


# --- jobs over a folder of tables -----------------------------------------------------


def _mr(spark: SparkSession, tables: str):
    return read_topic(spark, tables), read_table(spark, tables, "routes")


def route_hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    return hourly_counts(*_mr(spark, tables))


def ingest_lag_stats(spark: SparkSession, tables: str) -> DataFrame:
    return lag_stats(*_mr(spark, tables))


def ingest_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return lag_quantiles(*_mr(spark, tables))


def approx_hosts_per_route(spark: SparkSession, tables: str) -> DataFrame:
    return daily_hosts(*_mr(spark, tables))


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    return late_messages(*_mr(spark, tables))


def duplicate_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return repeated_deliveries(read_topic(spark, tables))


def offset_gaps_job(spark: SparkSession, tables: str) -> DataFrame:
    return offset_gaps(read_topic(spark, tables))


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    return schema_drift(*_mr(spark, tables))

"""Fleet reports built from routed agent messages: inventory, OS, packages, clocks, liveness.

Every job reads the raw topic (``messages``) and the subscriptions (``routes``).
"Latest" means greatest event time, then arrival time, partition and offset. It
is computed with ``max_by`` in a hash-partitioned aggregate with map-side
combine, so a host that holds a large share of all rows (such as the shared
``localhost`` identifier) is folded to one row per task before the shuffle.
Repeated deliveries of one record are exact copies; the ``max_by`` aggregates
and distinct counts are idempotent under copies, so no separate shuffle is
spent on removing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.config import read_table, run_folder
from fleetlake.functions.json import PAYLOAD_MAP, only_fields
from fleetlake.operators.routes import routes_reading
from fleetlake.operators.routing import (
    PAYLOAD_ID,
    RECORD_ID,
    latest_order,
    payload_table,
    reporting,
    routed_messages,
)
from fleetlake.sources.topic import read_topic


def _reports(messages: DataFrame, routes: DataFrame, source: str, value_type=PAYLOAD_MAP) -> DataFrame:
    return reporting(routed_messages(messages, routes_reading(routes, source), value_type))


def _first_fields():
    return F.try_element_at(F.col("payloads"), F.lit(1))["fields"]


def latest_report(messages: DataFrame, routes: DataFrame, source: str) -> DataFrame:
    """Per host: event time and first payload row of its latest report from ``source``."""
    rep = _reports(messages, routes, source)
    agg = rep.groupBy("host").agg(
        F.max_by(F.struct("event_time", _first_fields().alias("fields")), latest_order()).alias("m")
    )
    return agg.select("host", "m.event_time", "m.fields")


def _f(name: str):
    return F.try_element_at(F.col("fields"), F.lit(name))


def host_inventory(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Current hardware inventory per host from its latest system_info report."""
    return latest_report(messages, routes, "system_info").select(
        "host",
        "event_time",
        _f("hostname").alias("hostname"),
        _f("uuid").alias("uuid"),
        _f("cpu_brand").alias("cpu_brand"),
        _f("computer_name").alias("computer_name"),
        _f("cpu_logical_cores").try_cast("int").alias("cpu_logical_cores"),
        _f("physical_memory").try_cast("bigint").alias("physical_memory"),
    )


def host_os(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Current operating system per host from its latest os_version report."""
    return latest_report(messages, routes, "os_version").select(
        "host",
        "event_time",
        _f("name").alias("name"),
        _f("version").alias("version"),
        _f("codename").alias("codename"),
        _f("platform").alias("platform"),
        _f("major").try_cast("int").alias("major"),
    )


def os_counts(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Number of hosts per OS name and version, by each host's latest os_version report."""
    return (
        latest_report(messages, routes, "os_version")
        .select(_f("name").alias("name"), _f("version").alias("version"))
        .groupBy("name", "version")
        .agg(F.count(F.lit(1)).alias("hosts"))
    )


# --- package runs ----------------------------------------------------------------------
#
# A run is all deb_packages messages of one host with equal event time. Runs are
# first reduced to (host, event_time) pairs; since event time is in whole seconds a
# host has at most one run per second, which bounds every per-host window below.


PACKAGE = ("name", "arch", "version")


def package_reports(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Host, event time and packages of each deb_packages message; without packages, an empty array."""
    return _reports(messages, routes, "deb_packages", only_fields(*PACKAGE)).select("host", "event_time", F.col("payloads.fields").alias("packages"))


def _package_rows(reports: DataFrame) -> DataFrame:
    return reports.select("host", "event_time", F.inline("packages"))


def latest_packages(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Per host, distinct (name, arch, version) of its newest deb_packages run.

    These are the packages last listed when the host last reported. So the topic
    is parsed once, and a task hands on each package of a host once, not once per
    run. A run without packages counts as a row of nulls that lists nothing.
    """
    rep = _reports(messages, routes, "deb_packages", only_fields(*PACKAGE)).select("host", "event_time", F.inline_outer("payloads"))
    listed = F.col("position").isNotNull()
    seen = rep.groupBy("host", *[F.col("fields")[f].alias(f) for f in PACKAGE]).agg(
        F.max(F.when(listed, F.col("event_time"))).alias("event_time"), F.max(F.when(~listed, F.col("event_time"))).alias("empty_at")
    )
    # Both sides use both times, so that Spark plans the same aggregate for them and runs it once.
    newest = seen.groupBy("host").agg(F.max(F.greatest("event_time", "empty_at")).alias("event_time"))
    current = seen.where(F.col("event_time") >= F.coalesce("empty_at", "event_time"))
    return current.join(newest, ["host", "event_time"], "left_semi").select("host", "event_time", *PACKAGE)


def package_spread(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Hosts per (name, version) over each host's newest deb_packages run."""
    return (
        latest_packages(messages, routes)
        .select("host", "name", "version")
        .distinct()
        .groupBy("name", "version")
        .agg(F.count(F.lit(1)).alias("hosts"))
    )


def package_popularity(messages: DataFrame, routes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` package names on most hosts' newest run, ties by name, ranked 1..k."""
    per_name = (
        latest_packages(messages, routes)
        .select("host", "name")
        .distinct()
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("hosts"))
    )
    top = per_name.orderBy(F.desc("hosts"), F.asc("name")).limit(k)
    w = Window.orderBy(F.desc("hosts"), F.asc("name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name", "hosts")


def with_neighbours(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct runs of each key with the event times of the previous and next run.

    Neighbours are found within days, then between the ends of days, so that no
    task orders the whole history of a host name that many machines share.
    """
    runs = runs.withColumn("_day", F.floor(F.col("event_time") / 86_400))
    within = Window.partitionBy(*keys, "_day").orderBy("event_time")
    between = Window.partitionBy(*keys).orderBy("_day")
    days = (
        runs.groupBy(*keys, "_day")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .select(*keys, "_day", F.lag("last").over(between).alias("before"), F.lead("first").over(between).alias("after"))
    )
    return runs.join(days, [*keys, "_day"]).select(
        *keys,
        "event_time",
        F.coalesce(F.lag("event_time").over(within), "before").alias("prev_time"),
        F.coalesce(F.lead("event_time").over(within), "after").alias("next_time"),
    )


def install_periods(reports: DataFrame) -> DataFrame:
    """The unbroken series of a host's runs that list a package version.

    ``gone_by`` is the first run without it, null while it is still installed.
    """
    runs = with_neighbours(reports.select("host", "event_time").distinct(), ["host"])
    package = ["host", "name", "arch", "version"]
    w = Window.partitionBy(*package).orderBy("event_time")
    continued = F.coalesce(F.lag("event_time").over(w) == F.col("prev_time"), F.lit(False))
    return (
        _package_rows(reports).distinct().join(runs, ["host", "event_time"])
        .withColumn("starts", (~continued).cast("int"))
        .withColumn("series", F.sum("starts").over(w))
        .groupBy(*package, "series")
        .agg(
            F.min("event_time").alias("installed_from"),
            F.max("event_time").alias("last_seen"),
            F.max_by("next_time", "event_time").alias("gone_by"),
            F.count(F.lit(1)).alias("runs"),
        )
        .drop("series")
    )


def package_changes(reports: DataFrame) -> DataFrame:
    """Packages added, removed or changed in version between a host's consecutive runs."""
    runs = with_neighbours(reports.select("host", "event_time").distinct(), ["host"])
    pkgs = (
        _package_rows(reports)
        .groupBy("host", "event_time", "name", "arch")
        .agg(F.max("version").alias("version"))
        .join(runs, ["host", "event_time"])
    )
    new = pkgs.where(F.col("prev_time").isNotNull()).select(
        "host", "event_time", "name", "arch", F.col("version").alias("new_version"),
        F.lit(True).alias("in_new"),
    )
    old = pkgs.where(F.col("next_time").isNotNull()).select(
        "host", F.col("next_time").alias("event_time"), "name", "arch",
        F.col("version").alias("old_version"), F.lit(True).alias("in_old"),
    )
    keys = ["host", "event_time", "name", "arch"]
    n, o = new.alias("n"), old.alias("o")
    both = n.join(o, [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in keys], "full_outer").select(
        *[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in keys],
        "n.new_version", "o.old_version", "n.in_new", "o.in_old",
    )
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_version").eqNullSafe(F.col("new_version")), F.lit("changed"))
    )
    return both.select(*keys, change.alias("change"), "old_version", "new_version").where(
        F.col("change").isNotNull()
    )


# --- identities, liveness, clocks -----------------------------------------------------


def identity_collisions(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Host identifiers that reported more than one hardware uuid in system_info."""
    rows = payload_table(_reports(messages, routes, "system_info"), "host", "event_time").select(
        "host", "event_time", _f("uuid").alias("uuid")
    ).where(F.col("uuid").isNotNull())
    per_uuid = rows.groupBy("host", "uuid").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )
    return (
        per_uuid.groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("machines"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .where(F.col("machines") > 1)
    )


def _distinct_reports(messages: DataFrame, routes: DataFrame) -> DataFrame:
    rep = reporting(routed_messages(messages, routes))
    return rep.select(*RECORD_ID, "route", "host", "event_time", "timestamp").dropDuplicates(RECORD_ID)


def last_seen(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Per host: newest event time, newest arrival, message count and route count."""
    return _distinct_reports(messages, routes).groupBy("host").agg(
        F.max("event_time").alias("last_event_time"),
        F.max("timestamp").alias("last_arrival"),
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("route").alias("routes"),
    )


def silent_hosts(messages: DataFrame, routes: DataFrame, window_s: int = 86_400) -> DataFrame:
    """Hosts with no routed report within the last ``window_s`` seconds of the data."""
    per_host = reporting(routed_messages(messages, routes)).groupBy("host").agg(
        F.max("event_time").alias("last_event_time")
    )
    newest = per_host.select(F.max("last_event_time")).scalar()
    return per_host.where(F.col("last_event_time") < newest - F.lit(window_s)).select(
        "host",
        "last_event_time",
        ((newest - F.col("last_event_time")) / F.lit(3600.0)).alias("silent_hours"),
    )


def completeness(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route and host: runs delivered against those its schedule asks for, and the longest silence.

    Several machines may share a host name, so completeness can exceed 1. It is
    null for a route without a positive interval.
    """
    rep = reporting(routed_messages(messages, routes))
    runs = with_neighbours(rep.select("route", "host", "event_time").distinct(), ["route", "host"])
    per_host = runs.groupBy("route", "host").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("runs"),
        F.max(F.col("event_time") - F.col("prev_time")).alias("longest_gap_s"),
    )
    intervals = routes.select("route", F.when(F.col("interval_s") > 0, F.col("interval_s")).alias("interval_s")).distinct()
    expected = F.expr("(last_event_time - first_event_time) div interval_s + 1")
    return per_host.join(intervals, "route").withColumn("expected_runs", expected).select(
        "route", "host", "first_event_time", "last_event_time", "runs", "expected_runs",
        (F.col("runs") / F.col("expected_runs")).alias("completeness"), "longest_gap_s",
    )


def clock_skew(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Per host, the largest gap between its reported clock and the envelope event time."""
    rows = payload_table(_reports(messages, routes, "time"), "host", "event_time").select(
        *PAYLOAD_ID, "host", (_f("unix_time").try_cast("bigint") - F.col("event_time")).alias("d")
    ).where(F.col("d").isNotNull())
    # Exact copies of a record must count once, so samples are counted per payload identity.
    return rows.dropDuplicates(PAYLOAD_ID).groupBy("host").agg(
        F.max(F.abs("d")).alias("max_skew_s"), F.count(F.lit(1)).alias("samples")
    )


# --- jobs over a folder of tables -----------------------------------------------------


def _load(spark: SparkSession, tables: str):
    return read_topic(spark, tables), read_table(spark, tables, "routes")


def host_inventory_latest(spark: SparkSession, tables: str) -> DataFrame:
    return host_inventory(*_load(spark, tables))


def host_os_latest(spark: SparkSession, tables: str) -> DataFrame:
    return host_os(*_load(spark, tables))


def host_packages_latest(spark: SparkSession, tables: str) -> DataFrame:
    return latest_packages(*_load(spark, tables))


def _stored_package_reports(spark: SparkSession, tables: str) -> DataFrame:
    """The package reports, stored first where several steps read them, so that the topic is parsed once."""
    path = f"{run_folder(spark, 'package-reports')}/reports"
    package_reports(*_load(spark, tables)).write.parquet(path)
    return spark.read.parquet(path)


def package_changes_job(spark: SparkSession, tables: str) -> DataFrame:
    return package_changes(_stored_package_reports(spark, tables))


def package_version_spread(spark: SparkSession, tables: str) -> DataFrame:
    return package_spread(*_load(spark, tables))


def package_popularity_topk(spark: SparkSession, tables: str) -> DataFrame:
    return package_popularity(*_load(spark, tables))


def os_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return os_counts(*_load(spark, tables))


def identity_collisions_job(spark: SparkSession, tables: str) -> DataFrame:
    return identity_collisions(*_load(spark, tables))


def host_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    return last_seen(*_load(spark, tables))


def stale_hosts(spark: SparkSession, tables: str) -> DataFrame:
    return silent_hosts(*_load(spark, tables))


def host_clock_skew(spark: SparkSession, tables: str) -> DataFrame:
    return clock_skew(*_load(spark, tables))


def package_install_periods(spark: SparkSession, tables: str) -> DataFrame:
    return install_periods(_stored_package_reports(spark, tables))


def report_completeness(spark: SparkSession, tables: str) -> DataFrame:
    return completeness(*_load(spark, tables))

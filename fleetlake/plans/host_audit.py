"""Audits of hosts over time: what changed in a machine, and which packages need patching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.config import read_table, run_folder
from fleetlake.functions.versions import version_key
from fleetlake.operators.routes import routes_reading
from fleetlake.operators.routing import payload_table, reporting, routed_messages
from fleetlake.sources.topic import read_topic

DAY_S = 86_400


MACHINE = ["route", "host", "has_uuid", "uuid"]


def machine_reports(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """The payload fields that each machine reported on each route, one row per second.

    A machine is a host with a hardware ``uuid``, or without one. Of several
    reports in one second the last to arrive counts.
    """
    rows = payload_table(reporting(routed_messages(messages, routes)), "host", "event_time", "timestamp")
    uuid = F.try_element_at("fields", F.lit("uuid"))
    return rows.withColumns({"has_uuid": uuid.isNotNull(), "uuid": F.coalesce(uuid, F.lit(""))}).groupBy(
        *MACHINE, "event_time"
    ).agg(F.max_by("fields", F.struct("timestamp", "partition", "offset", "position")).alias("fields"))


def config_changes(reports: DataFrame) -> DataFrame:
    """Per machine and route, each field whose value differs from the machine's previous report.

    A missing field equals a null one. First reports give no rows.

    Reports are ordered within days, and the last one of each day is handed on
    to the next. So no task holds the history of a host name that many machines share.
    """
    reports = reports.withColumn("day", F.floor(F.col("event_time") / DAY_S))
    days = reports.groupBy(*MACHINE, "day").agg(F.max_by("fields", "event_time").alias("last"))
    between = Window.partitionBy(*MACHINE).orderBy("day")
    within = Window.partitionBy(*MACHINE, "day").orderBy("event_time")
    earlier = days.select(*MACHINE, "day", F.lag("last").over(between).alias("day_before"))
    pairs = reports.withColumn("previous", F.lag("fields").over(within)).join(earlier, [*MACHINE, "day"]).withColumn(
        "previous", F.coalesce("previous", "day_before")
    ).where(F.col("previous").isNotNull())
    names = F.array_union(F.map_keys("previous"), F.map_keys("fields"))
    values = F.transform(names, lambda n: F.struct(
        n.alias("field"), F.try_element_at("previous", n).alias("old_value"), F.try_element_at("fields", n).alias("new_value")
    ))
    differing = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return pairs.select(
        "route", "host", F.when(F.col("has_uuid"), F.col("uuid")).alias("uuid"), "event_time", F.inline(differing)
    )


def package_sightings(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """When each host first and last reported each package version.

    A host's reports without packages give a row of nulls, so that the newest
    ``last_seen`` of a host is that of its newest report.
    """
    rep = reporting(routed_messages(messages, routes_reading(routes, "deb_packages")))
    fields = [F.try_element_at("fields", F.lit(f)).alias(f) for f in ("name", "arch", "version")]
    return rep.select("host", "event_time", F.inline_outer("payloads")).groupBy("host", *fields).agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )


def outdated(sightings: DataFrame) -> DataFrame:
    """Installed package versions that rank below the newest one installed on any host.

    ``newest_since`` is when any host first reported that newest version, of
    equally ranked ones the greatest text. Texts that are no Debian version are ignored.
    """
    hosts = sightings.groupBy("host").agg(F.max("last_seen").alias("last_seen"))
    current = sightings.join(hosts, ["host", "last_seen"], "left_semi").withColumn("rank", version_key(F.col("version")))
    current = current.where(F.col("rank").isNotNull()).select("host", "name", "arch", "version", "rank")
    newest = current.groupBy("name", "arch").agg(F.max(F.struct("rank", "version")).alias("newest"))
    since = sightings.groupBy("name", "arch", "version").agg(F.min("first_seen").alias("newest_since"))
    n, s = newest.alias("n"), since.alias("s")
    same = F.col("n.name").eqNullSafe(F.col("s.name")) & F.col("n.arch").eqNullSafe(F.col("s.arch"))
    targets = n.join(s, same & (F.col("n.newest.version") == F.col("s.version"))).select("n.*", "newest_since").alias("t")
    c = current.alias("c")
    package = F.col("c.name").eqNullSafe(F.col("t.name")) & F.col("c.arch").eqNullSafe(F.col("t.arch"))
    return c.join(targets, package & (F.col("c.rank") < F.col("t.newest.rank"))).select(
        "host", "c.name", "c.arch", "c.version", F.col("newest.version").alias("newest_version"), "newest_since"
    )


# --- jobs over a folder of tables -----------------------------------------------------


def machine_config_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What changed in each machine's hardware and operating system. The reports are stored first, so that the topic is parsed once."""
    routes = read_table(spark, tables, "routes")
    audited = routes_reading(routes, "system_info").union(routes_reading(routes, "os_version"))
    path = f"{run_folder(spark, 'machine-config')}/reports"
    machine_reports(read_topic(spark, tables), audited).write.parquet(path)
    return config_changes(spark.read.parquet(path))


def outdated_packages(spark: SparkSession, tables: str) -> DataFrame:
    """Packages to patch. The sightings are stored first, so that the topic is parsed once."""
    path = f"{run_folder(spark, 'outdated-packages')}/sightings"
    package_sightings(read_topic(spark, tables), read_table(spark, tables, "routes")).write.parquet(path)
    return outdated(spark.read.parquet(path))

"""Routing of topic messages and flattening of their payloads.

A message is routed when its value is a JSON object whose ``name`` equals one of
the subscribed route names exactly. Its payload rows are the ``columns`` object
(position 0), else the elements of ``snapshot`` (positions 0, 1, ...). A payload
row is identified by ``(topic, partition, offset, position)``, which is stable
across reruns and independent of how the input is partitioned.

Messages are matched by a join with the routes, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.json import (
    PAYLOAD_MAP,
    event_seconds,
    payload_rows,
    with_envelope,
)
from fleetlake.sources.topic import RECORD_ID

#: Transport and identity columns a payload field may not replace (compared ignoring case).
RESERVED_NAMES = ("key", "value", "topic", "partition", "offset", "timestamp", "id", "route", "position")

PAYLOAD_ID = RECORD_ID + ["position"]


def route_names(routes: DataFrame) -> list[str]:
    """Subscribed route names; an ingest writes one table for each."""
    rows = routes.select("route").where(F.col("route").isNotNull()).distinct().collect()
    return sorted(r["route"] for r in rows)


def match_routes(df: DataFrame, routes: DataFrame, name: Column) -> DataFrame:
    """Rows whose ``name`` equals a subscribed route."""
    subscribed = routes.select(F.col("route").alias("_route")).distinct()
    return df.join(subscribed, name == F.col("_route"), "left_semi")


def routed_messages(messages: DataFrame, routes: DataFrame, value_type=PAYLOAD_MAP) -> DataFrame:
    """Routed messages with route, host, event time and their payload rows.

    Columns: topic, partition, offset, key, timestamp, route, host, event_time,
    payloads (array of struct(position int, fields map<string,string>), or of what ``value_type`` makes of the fields).
    Repeated records are not removed here; callers deduplicate where counts need it.
    """
    env = F.col("env")
    df = with_envelope(messages.select(*RECORD_ID, "key", "timestamp", "value"))
    df = match_routes(df, routes, env["name"])
    return df.select(
        *RECORD_ID,
        "key",
        "timestamp",
        env["name"].alias("route"),
        env["hostIdentifier"].alias("host"),
        event_seconds(env["unixTime"]).alias("event_time"),
        payload_rows(env, value_type).alias("payloads"),
    )


def reporting(routed: DataFrame) -> DataFrame:
    """Routed messages that name a host and carry an integer event time."""
    return routed.where(F.col("host").isNotNull() & F.col("event_time").isNotNull())


def payload_table(routed: DataFrame, *extra: str) -> DataFrame:
    """One row per payload row: route, identity, position, fields, plus ``extra`` columns.

    The outer generator keeps Spark from parsing every payload a second time, only to skip empty ones early.
    """
    return routed.select("route", *RECORD_ID, *extra, F.inline_outer("payloads")).where(F.col("position").isNotNull())


def long_form(payloads: DataFrame, *extra: str) -> DataFrame:
    """One row per payload row and field with a non-null value, the value as text."""
    return payloads.select(
        "route", *PAYLOAD_ID, *extra, F.explode("fields").alias("field", "value")
    ).where(F.col("value").isNotNull())


def latest_order() -> Column:
    """Ordering of a host's messages on a route: event time, arrival, partition, offset."""
    return F.struct("event_time", "timestamp", "partition", "offset")

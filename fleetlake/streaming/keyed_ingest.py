"""Ingest of the topic into tables that hold one current row per business key.

Each route names its own record key, ordering field and merge mode. The row with
the greatest ordering value wins, whichever batch brings it, so neither batch
boundaries nor late messages change what a table holds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.changes import TableSpec
from fleetlake.operators.keyed_table import KeyedTable
from fleetlake.operators.routing import PAYLOAD_ID, payload_table, routed_messages
from fleetlake.sources.topic import distinct_records
from fleetlake.streaming.ingest import KEPT_COLUMNS, RouteIngest

CURRENT_ROWS = TableSpec(key=("record_key",), partition_by=(), order_by="arrival",
                         tie_breaker="offset", late_loses=True)


@dataclass(frozen=True)
class RouteSettings:
    """How one route's table is kept: its key, its ordering field and when rows are merged.

    The key is made of the reporting host (``by_host``) and payload ``fields``.
    ``order_by`` is ``timestamp`` (arrival) or ``event_time``; ``mode`` is ``cow``
    to merge when writing or ``mor`` to merge when reading.
    """

    fields: tuple[str, ...] = ()
    by_host: bool = False
    order_by: str = "timestamp"
    mode: str = "mor"

    def key(self) -> Column:
        """The key values as a JSON array; null if one is missing."""
        parts = [F.col("host")] * self.by_host + [F.try_element_at("fields", F.lit(f)) for f in self.fields]
        return F.when(reduce(Column.__and__, [p.isNotNull() for p in parts]), F.to_json(F.array(*parts)))


class KeyedRouteIngest(RouteIngest):
    """Keeps the newest payload row of each record key in one table per route."""

    lead = ["record_key", "arrival"]

    def __init__(self, spark: SparkSession, root: str, settings: dict[str, RouteSettings], **options):
        super().__init__(spark, root, sorted(settings), **options)
        self.settings = settings

    def table(self, route: str | None = None) -> KeyedTable:
        if route not in self._tables:
            self._tables[route] = KeyedTable(self.spark, f"{self.root}/{route}", CURRENT_ROWS, self.settings[route].mode)
        return self._tables[route]

    def payload_rows(self, batch: DataFrame, routes: DataFrame) -> DataFrame:
        """The newest row of each key in the batch; rows without a whole key are left out."""
        rows = payload_table(routed_messages(distinct_records(batch), routes), "key", "timestamp", "host", "event_time")
        of_route = lambda value: F.coalesce(*[F.when(F.col("route") == r, value(s)) for r, s in self.settings.items()])
        # Both kinds of ordering value as microseconds, so that all routes share one column type.
        moment = {"timestamp": F.unix_micros("timestamp"), "event_time": F.col("event_time") * 1_000_000}
        arrival = F.struct(of_route(lambda s: moment[s.order_by]).alias("at"), "partition", "offset", "position")
        keyed = rows.withColumns({"record_key": of_route(RouteSettings.key), "arrival": arrival})
        newest = F.max_by(F.struct(*KEPT_COLUMNS, "position", "fields", "arrival"), "arrival").alias("row")
        return keyed.where("record_key is not null").groupBy("route", "record_key").agg(newest).select("route", "record_key", "row.*")


def current_rows(ingest: KeyedRouteIngest) -> DataFrame:
    """Which payload row is current for each route and record key."""
    found = ingest.spark.createDataFrame([], "route string, topic string, partition int, offset bigint, position int, timestamp timestamp")
    for route in ingest.written_routes():
        found = found.union(ingest.table(route).snapshot().select(F.lit(route), *PAYLOAD_ID, "timestamp"))
    return found

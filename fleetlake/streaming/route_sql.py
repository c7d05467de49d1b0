"""Stored route tables for SQL clients."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.files import register_external
from fleetlake.streaming.ingest import OTHER_FIELDS, RouteIngest, stored_name

#: Cores and memory per operating system, by each host's latest report on both tables.
FLEET_CAPACITY_SQL = """
WITH hardware AS (
  SELECT host, max_by(struct(cpu_logical_cores, physical_memory),
                      struct(event_time, timestamp, partition, offset)) AS r
  FROM {hardware} WHERE position = 0 AND host IS NOT NULL AND event_time IS NOT NULL GROUP BY host
), system AS (
  SELECT host, max_by(struct(name, version), struct(event_time, timestamp, partition, offset)) AS r
  FROM {system} WHERE position = 0 AND host IS NOT NULL AND event_time IS NOT NULL GROUP BY host
)
SELECT system.r.name AS os_name, system.r.version AS os_version, count(*) AS hosts,
  sum(CASE WHEN hardware.r.cpu_logical_cores RLIKE '^[+-]?[0-9]+$'
      THEN try_cast(hardware.r.cpu_logical_cores AS BIGINT) END) AS logical_cores,
  sum(CASE WHEN hardware.r.physical_memory RLIKE '^[+-]?[0-9]+$'
      THEN try_cast(hardware.r.physical_memory AS BIGINT) END) AS memory_bytes
FROM hardware JOIN system ON hardware.host = system.host
GROUP BY system.r.name, system.r.version
"""


def table_name(route: str) -> str:
    """A name for SQL from a route's name."""
    return "route_" + re.sub("[^a-z0-9]+", "_", route.lower())


def _with_fields(ingest: RouteIngest, route: str, fields: list[str]) -> DataFrame:
    """A route's stored rows; ``fields`` have columns even where no message held them."""
    if ingest.table(route).commits():
        rows = ingest.table(route).snapshot()
    else:
        kept = "key string, topic string, partition int, offset bigint, timestamp timestamp, host string, event_time bigint"
        rows = ingest.spark.createDataFrame([], f"{kept}, position int, {OTHER_FIELDS} map<string,string>")
    for f in fields:
        name = stored_name(f)
        found = [F.col(name)] if name in rows.columns else []
        rows = rows.withColumn(name, F.coalesce(*found, F.try_element_at(OTHER_FIELDS, F.lit(f))))
    return rows


def register_routes(ingest: RouteIngest, folder: str, fields: dict[str, list[str]]) -> dict[str, str]:
    """Export every route's table under ``folder`` as an unmanaged external table; returns their names.

    ``fields`` lists, per route, payload fields that queries count on.
    """
    names = {}
    for route in ingest.routes:
        rows, path = _with_fields(ingest, route, fields.get(route, [])), f"{folder}/{table_name(route)}"
        rows.write.option("compression", "zstd").parquet(path)
        names[route] = register_external(ingest.spark, table_name(route), path, rows.schema, [])
    return names

"""Lookup of subscribed routes by the agent table their scheduled query reads.

The routes table carries each route's scheduled SQL (``select * from system_info``).
Jobs that need "the system_info route" select it from there instead of
hard-coding a pack and query name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def routes_reading(routes: DataFrame, source: str) -> DataFrame:
    """The rows of ``routes`` whose scheduled query reads agent table ``source``."""
    return routes.where(F.col("sql").rlike(rf"(?i)\bfrom\s+{re.escape(source)}\b"))

"""Debian package versions as text that sorts in version order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``[epoch:]upstream[-revision]``, with the characters that versions may hold.
VERSION = "^([0-9]+:)?[0-9][A-Za-z0-9.+~-]*$"


def _number(digits: Column) -> Column:
    """A run of digits, led by its length, so that text order is numeric order however long it is."""
    plain = F.regexp_replace(digits, "^0+", "")
    return F.concat(F.lit('"'), F.lpad(F.length(plain).cast("string"), 9, "0"), plain)


def _part(text: Column) -> Column:
    """One part of a version. ``~`` sorts before the part's end, that before letters, and those before the rest."""
    closed = F.when(text.rlike("[0-9]$"), text).otherwise(F.concat(text, F.lit("0")))
    runs = F.regexp_extract_all(closed, F.lit("([0-9]+|[^0-9]+)"), F.lit(1))
    keys = F.transform(runs, lambda r: F.when(r.rlike("^[0-9]"), _number(r)).otherwise(F.translate(r, "~+-.", "!{|}")))
    return F.concat(F.array_join(keys, ""), F.lit('"'))


def version_key(version: Column) -> Column:
    """Text whose order is Debian's order of ``version``; null where that is no version.

    Versions of equal rank, such as ``1.0`` and ``1.00-0``, have equal keys.
    """
    epoch = F.regexp_extract(version, "^([0-9]+):", 1)
    rest = F.regexp_replace(version, "^[0-9]+:", "")
    upstream = F.regexp_replace(rest, "-[^-]*$", "")
    revision = F.regexp_extract(rest, "-([^-]*)$", 1)
    return F.when(version.rlike(VERSION) & ~version.contains("\n"), F.concat(_number(epoch), _part(upstream), _part(revision)))

"""Corrections of a keyed table's past: undoing faulty commits, restating what was reported.

Both compare two winners of each record, one among all its changes and one
among some of them. They are found in the same aggregate, so the change log is
shuffled once, and each task first folds its rows to one per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.changes import TRIPS, TableSpec


def two_winners(valid: DataFrame, among: Column, spec: TableSpec = TRIPS) -> DataFrame:
    """Per record its winning change (``winner``) and the one among the rows where ``among`` holds (``other``).

    Both are structs of the change's columns; ``other`` is null where no row qualifies.
    """
    change = F.struct(*[F.col(c) for c in valid.columns])
    order = F.struct("commit_time", spec.order_by, spec.tie_breaker)
    return valid.groupBy(*spec.record).agg(
        F.max_by(change, order).alias("winner"), F.max_by(change, F.when(among, order)).alias("other")
    )


def undo_changes(valid: DataFrame, undone: list[str], spec: TableSpec = TRIPS) -> DataFrame:
    """The changes that take the commits ``undone`` back, as one batch for a new commit.

    A record whose newest change lies in an undone commit returns to its newest
    other change: ``action`` is ``restore`` where that is an upsert, else
    ``remove``. Records changed since by another commit, and those that are
    deleted either way, need no correction. ``restored_change_id`` and
    ``restored_commit_time`` name the change that is live again.
    """
    faulty = F.col("commit_time").isin(undone)
    found = two_winners(valid, ~faulty, spec).where(F.col("winner.commit_time").isin(undone))
    restored = F.coalesce(F.col("other.op") == "upsert", F.lit(False))
    values = [
        F.when(restored, F.col(f"other.{c}")).otherwise(F.col(f"winner.{c}") if c == spec.order_by else F.lit(None)).alias(c)
        for c in spec.columns if c not in spec.record
    ]
    return found.where(restored | (F.col("winner.op") == "upsert")).select(
        *spec.record, *values,
        F.when(restored, F.lit("upsert")).otherwise(F.lit("delete")).alias("op"),
        F.coalesce(F.when(restored, F.col(f"other.{spec.tie_breaker}")), F.col(f"winner.{spec.tie_breaker}")).alias(spec.tie_breaker),
        F.when(restored, F.lit("restore")).otherwise(F.lit("remove")).alias("action"),
        F.when(restored, F.col(f"other.{spec.tie_breaker}")).alias("restored_change_id"),
        F.when(restored, F.col("other.commit_time")).alias("restored_commit_time"),
    )


def restated_totals(valid: DataFrame, instant: str, by: str, amount: str, spec: TableSpec = TRIPS) -> DataFrame:
    """Count and total of the records live at ``instant``, per ``by``: as credited then, and as they stand now.

    Records that became live later are left out; those deleted since count for
    nobody now. A null amount adds nothing.
    """
    then_known = F.col("commit_time") <= F.lit(instant)
    covered = two_winners(valid, then_known, spec).where(F.col("other.op") == "upsert")

    def credit(change: str, now: bool) -> Column:
        return F.struct(F.col(f"{change}.op").alias("op"), F.col(f"{change}.{by}").alias(by),
                        F.col(f"{change}.{amount}").alias("amount"), F.lit(now).alias("now"))

    credits = covered.select(F.inline(F.array(credit("other", False), credit("winner", True)))).where(F.col("op") == "upsert")

    def total(now: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("now") == now, F.col("amount"))), F.lit(0.0))

    return credits.groupBy(by).agg(
        F.count_if(~F.col("now")).alias("records_then"), total(False).alias("total_then"),
        F.count_if("now").alias("records_now"), total(True).alias("total_now"),
    )

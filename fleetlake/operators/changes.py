"""Change-log semantics of a keyed table: precombine, latest version, reads and audits.

A keyed table is described by a :class:`TableSpec`: record key, partition
columns and ordering field. A record is identified by partition plus key (a
key that moves to another partition is a second record). Changes carry
``commit_time`` (an instant that sorts as text), ``op`` (``upsert``/``delete``),
``change_id`` (later is larger within a batch) and the record's columns.

Winner rule: the latest commit, then the greatest ordering value, then the
greatest change id. Exact repeated change rows tie on all three and collapse
to one, so no separate deduplication shuffle is needed before a ``latest``.

All operations here are lazy DataFrame transformations; only commit instants
(a small, bounded list) ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Instant that sorts before every real instant ("read everything").
BEGINNING = "00000000000000"


@dataclass(frozen=True)
class TableSpec:
    """Key, partitioning and ordering of a keyed table.

    With ``late_loses`` the ordering value decides before the commit, so that a
    late, older row never replaces a newer one. Such tables take no deletes.
    """

    key: tuple[str, ...] = ("uuid",)
    partition_by: tuple[str, ...] = ("partitionpath",)
    order_by: str = "ts"
    tie_breaker: str = "change_id"
    columns: tuple[str, ...] = field(default_factory=tuple)
    late_loses: bool = False

    @property
    def record(self) -> list[str]:
        return [*self.partition_by, *self.key]


#: The trips table: record key ``uuid`` within ``partitionpath``, ordered by ``ts``.
TRIPS = TableSpec(
    columns=(
        "uuid", "partitionpath", "ts", "rider", "driver", "fare",
        "begin_lat", "begin_lon", "end_lat", "end_lon",
    )
)


def _winner_order(spec: TableSpec, with_commit: bool = True) -> list[Column]:
    order = [F.col("commit_time").desc()] if with_commit else []
    return order + [F.col(spec.order_by).desc_nulls_last(), F.col(spec.tie_breaker).desc_nulls_last()]


def completed(commits: DataFrame) -> DataFrame:
    """Distinct instants of completed commits."""
    return commits.where(F.col("state") == "completed").select("commit_time").distinct()


def completed_instants(commits: DataFrame) -> list[str]:
    """Instants of completed commits, ascending."""
    return sorted(r["commit_time"] for r in completed(commits).collect())


def in_completed(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Change rows that belong to a completed commit."""
    return changes.join(completed(commits), "commit_time", "left_semi").select(changes.columns)


def valid_changes(changes: DataFrame, commits: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """Changes the table accepts: completed commit, a known op, all key columns set."""
    ok = F.col("op").isin("upsert", "delete")
    for k in spec.key:
        ok = ok & F.col(k).isNotNull()
    return in_completed(changes, commits).where(ok)


def latest(changes: DataFrame, spec: TableSpec = TRIPS, per_commit: bool = False) -> DataFrame:
    """The winning change of each record (of each record and commit with ``per_commit``).

    Planned as one shuffle on the record columns with a map-side
    ``WindowGroupLimit`` that already keeps one row per record and task.
    """
    part = spec.record + (["commit_time"] if per_commit else [])
    w = Window.partitionBy(*part).orderBy(*_winner_order(spec, with_commit=not per_commit))
    return changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def live_rows(winners: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """Table rows from winning changes: upserts only, stamped with ``_commit_time``."""
    cols = list(spec.columns) or [c for c in winners.columns if c not in ("op", "commit_time")]
    return winners.where(F.col("op") == "upsert").select(
        F.col("commit_time").alias("_commit_time"), *cols
    )


def snapshot(valid: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """Current version of every live record."""
    return live_rows(latest(valid, spec), spec)


def as_of(valid: DataFrame, instant: str, spec: TableSpec = TRIPS) -> DataFrame:
    """The table as it stood at ``instant`` (inclusive)."""
    return snapshot(valid.where(F.col("commit_time") <= F.lit(instant)), spec)


def changed_since(valid: DataFrame, instant: str, spec: TableSpec = TRIPS) -> DataFrame:
    """Current version of records whose winner is newer than ``instant``; deletes omitted.

    The latest commit wins, so older changes can't matter and are not read. Only
    where a late row may lose to an older commit's does the whole history count.
    """
    newer = F.col("commit_time") > F.lit(instant)
    if spec.late_loses:
        return live_rows(latest(valid, spec).where(newer), spec)
    return snapshot(valid.where(newer), spec)


def precombine(changes: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """One change per record and commit: greatest ordering value, then change id."""
    return latest(changes, spec, per_commit=True)


def versions(valid: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """Per record and commit its batch winner, with the previous version's op and ordering value.

    Window partitions hold one record's versions, at most one per commit.
    """
    v = precombine(valid, spec)
    w = Window.partitionBy(*spec.record).orderBy("commit_time")
    return v.select(
        "*",
        F.row_number().over(w).cast("int").alias("version"),
        F.lag("op").over(w).alias("prev_op"),
        F.lag(spec.order_by).over(w).alias("prev_" + spec.order_by),
    )


def tagged(valid: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """Each batch winner classified against the record's state just before its commit."""
    v = versions(valid, spec)
    live_before = F.coalesce(F.col("prev_op") == "upsert", F.lit(False))
    kind = (
        F.when((F.col("op") == "upsert") & ~live_before, F.lit("insert"))
        .when(F.col("op") == "upsert", F.lit("update"))
        .when(live_before, F.lit("delete"))
        .otherwise(F.lit("noop"))
    )
    return v.withColumn("kind", kind)


def tag_batch(batch: DataFrame, stored_keys: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """One precombined batch classified against the keys of the live records: no older version is read.

    ``stored_keys`` has the record columns of every live record, each once.
    """
    stored = stored_keys.select(*[F.col(c).alias("_s_" + c) for c in spec.record], F.lit(True).alias("_live"))
    same = [batch[c].eqNullSafe(stored["_s_" + c]) for c in spec.record]
    known = F.coalesce(F.col("_live"), F.lit(False))
    kind = F.when(F.col("op") == "upsert", F.when(known, F.lit("update")).otherwise(F.lit("insert"))).when(known, F.lit("delete")).otherwise(F.lit("noop"))
    return batch.join(stored, same, "left").select(*batch.columns, kind.alias("kind"))


def live_deltas(valid: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """Per commit, the change in the number of live records it caused."""
    v = versions(valid, spec)
    after = (F.col("op") == "upsert").cast("int")
    before = F.coalesce(F.col("prev_op") == "upsert", F.lit(False)).cast("int")
    return v.groupBy("commit_time").agg(F.sum(after - before).alias("delta"))


def live_counts(valid: DataFrame, instants: list[str], spec: TableSpec = TRIPS) -> DataFrame:
    """Number of live records after each of ``instants`` (a running sum over commits)."""
    spark = valid.sparkSession
    timeline = spark.createDataFrame([(i,) for i in instants], "commit_time string")
    per = timeline.join(live_deltas(valid, spec), "commit_time", "left").fillna(0, ["delta"])
    w = Window.orderBy("commit_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("commit_time", F.sum("delta").over(w).cast("bigint").alias("live_records"))


def normalized_key(c: Column) -> Column:
    """A requested key as compared with stored keys: trimmed and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def stale_updates(valid: DataFrame, spec: TableSpec = TRIPS) -> DataFrame:
    """Upsert versions whose ordering value is older than the upsert they replaced."""
    o = spec.order_by
    v = versions(valid, spec)
    return v.where(
        (F.col("op") == "upsert") & (F.col("prev_op") == "upsert") & (F.col(o) < F.col("prev_" + o))
    )


def diff(valid: DataFrame, t1: str, t2: str, spec: TableSpec = TRIPS) -> DataFrame:
    """Records added, removed or changed (another winning change) between two instants."""
    def state(t):
        w = latest(valid.where(F.col("commit_time") <= F.lit(t)), spec)
        return w.where(F.col("op") == "upsert").select(*spec.record, spec.tie_breaker)

    a, b = state(t1).alias("a"), state(t2).alias("b")
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in spec.record]
    j = a.join(b, cond, "full_outer")
    tb = spec.tie_breaker
    change = (
        F.when(F.col(f"a.{tb}").isNull(), F.lit("added"))
        .when(F.col(f"b.{tb}").isNull(), F.lit("removed"))
        .when(F.col(f"a.{tb}") != F.col(f"b.{tb}"), F.lit("changed"))
    )
    return j.select(
        *[F.coalesce(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in spec.record],
        change.alias("change"),
    ).where(F.col("change").isNotNull())

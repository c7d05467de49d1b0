"""Jobs over the keyed trips table: reads, audits, key requests and stored-table maintenance.

Inputs are the change batches (``trip_changes``), the commit timeline
(``trip_commits``) and key requests (``key_requests``). Rows of commits that
never completed are ignored everywhere. Read-only jobs evaluate the change-log
semantics directly with one shuffle on the record key; jobs that are about
storage (building, upserting, compacting, retaining, erasing, exporting) write
a real :class:`~fleetlake.operators.keyed_table.KeyedTable` under the session's
shared folder and return what they read back from it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.config import read_table, run_folder
from fleetlake.operators import changes as ch
from fleetlake.operators.changes import TRIPS, normalized_key, valid_changes
from fleetlake.operators.files import file_sizes, read_keys, register_external, write_by_key, write_sized
from fleetlake.operators.increments import PartitionTotals
from fleetlake.operators.keyed_table import KeyedTable, HorizonError

SNAPSHOT_COLUMNS = ["_commit_time", *TRIPS.columns]

#: Stored changes per bucket of record states.
BUCKET_BYTES = 128 << 20

#: Default instants of the parameterised reads.
TIME_TRAVEL_AT = "20240308000000"
TIME_TRAVEL_QUERY_AT = "20240310000000"
INCREMENTAL_AFTER = "20240311000000"
DIFF_FROM, DIFF_TO = "20240308000000", "20240314000000"


def _load(spark: SparkSession, tables: str):
    return read_table(spark, tables, "trip_changes"), read_table(spark, tables, "trip_commits")


def _valid(spark: SparkSession, tables: str) -> DataFrame:
    return valid_changes(*_load(spark, tables))


# --- reads of the change log ----------------------------------------------------------


def snapshot_read(spark: SparkSession, tables: str) -> DataFrame:
    """Current version of every live trip record."""
    return ch.snapshot(_valid(spark, tables))


def time_travel_read(spark: SparkSession, tables: str, instant: str = TIME_TRAVEL_AT) -> DataFrame:
    """The trips table as it stood at ``instant`` (inclusive)."""
    return ch.as_of(_valid(spark, tables), instant)


def trip_time_travel_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every record live at the default past instant."""
    return time_travel_read(spark, tables, TIME_TRAVEL_QUERY_AT)


def incremental_read(spark: SparkSession, tables: str, instant: str = INCREMENTAL_AFTER) -> DataFrame:
    """Current version of records changed after ``instant`` (exclusive), deletes omitted."""
    return ch.changed_since(_valid(spark, tables), instant)


def precombine(spark: SparkSession, tables: str) -> DataFrame:
    """One change per (commit, record) over all rows with a key, whatever the commit state."""
    c = read_table(spark, tables, "trip_changes").where(F.col("uuid").isNotNull())
    return ch.precombine(c).select(
        "change_id", "commit_time", "op", "uuid", "partitionpath", "ts", "fare"
    )


def project_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Chosen snapshot columns under new names."""
    return snapshot_read(spark, tables).select(
        F.col("uuid").alias("trip_id"),
        F.col("partitionpath").alias("region"),
        "rider",
        "driver",
        F.col("fare").alias("fare_amount"),
        F.col("_commit_time").alias("commit"),
    )


def filter_compare(spark: SparkSession, tables: str, threshold: float = 21.0) -> DataFrame:
    """Snapshot records whose current fare exceeds ``threshold``."""
    return snapshot_read(spark, tables).where(F.col("fare") > F.lit(threshold))


def commit_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot rows with commit time, record key and partition path as columns."""
    return snapshot_read(spark, tables).select(
        "_commit_time",
        F.col("uuid").alias("_record_key"),
        F.col("partitionpath").alias("_partition_path"),
        "fare",
    )


def _snapshot_commits(spark: SparkSession, tables: str) -> DataFrame:
    return snapshot_read(spark, tables).select(F.col("_commit_time").alias("commit_time")).distinct()


def distinct_commits(spark: SparkSession, tables: str) -> DataFrame:
    """Commits that still own at least one snapshot row."""
    return _snapshot_commits(spark, tables)


def commit_history(spark: SparkSession, tables: str, n: int = 50) -> DataFrame:
    """The first ``n`` commits owning snapshot rows, ascending, ranked."""
    top = _snapshot_commits(spark, tables).orderBy("commit_time").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("commit_time")).cast("int").alias("rank"), "commit_time"
    )


def start_instant(snapshot: DataFrame) -> DataFrame:
    """One row: the second-newest commit owning snapshot rows, or the beginning of time."""
    top2 = snapshot.select(F.col("_commit_time").alias("c")).distinct().orderBy(F.desc("c")).limit(2)
    return top2.agg(
        F.when(F.count(F.lit(1)) >= 2, F.min("c")).otherwise(F.lit(ch.BEGINNING)).alias("commit_time")
    )


def previous_commit(spark: SparkSession, tables: str) -> DataFrame:
    """Start instant of an incremental read."""
    return start_instant(snapshot_read(spark, tables))


# --- SQL over views -------------------------------------------------------------------

#: Fare query of the current snapshot, as run by SQL clients over the view.
SNAPSHOT_FARE_SQL = (
    "SELECT uuid, partitionpath, fare, begin_lon, begin_lat, ts "
    "FROM trips_snapshot WHERE fare > 20.0"
)

#: Fare query of an increment, over the view of changed records.
INCREMENTAL_FARE_SQL = (
    "SELECT _commit_time, uuid, partitionpath, fare, begin_lon, begin_lat, ts "
    "FROM trips_incremental WHERE fare > 20.0"
)

#: Records and total fare per partition of the snapshot view.
PARTITION_TOTALS_SQL = (
    "SELECT partitionpath, COUNT(*) AS records, SUM(fare) AS fare_total "
    "FROM trips_snapshot GROUP BY partitionpath"
)


def trip_snapshot_fare_query(spark: SparkSession, tables: str) -> DataFrame:
    snapshot_read(spark, tables).createOrReplaceTempView("trips_snapshot")
    return spark.sql(SNAPSHOT_FARE_SQL)


def trip_incremental_fare_query(spark: SparkSession, tables: str) -> DataFrame:
    """Find the second-newest snapshot commit, then query what changed after it in SQL."""
    valid = _valid(spark, tables)
    begin = start_instant(ch.snapshot(valid)).first()["commit_time"]
    ch.changed_since(valid, begin).createOrReplaceTempView("trips_incremental")
    return spark.sql(INCREMENTAL_FARE_SQL)


def sql_view(spark: SparkSession, tables: str) -> DataFrame:
    snapshot_read(spark, tables).createOrReplaceTempView("trips_snapshot")
    return spark.sql(PARTITION_TOTALS_SQL)


# --- audits ---------------------------------------------------------------------------


def tag_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Each commit's winning changes as insert, update, delete or noop."""
    return ch.tagged(_valid(spark, tables)).select("commit_time", "uuid", "partitionpath", "kind")


def commit_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per completed commit: inserts, updates, deletes, noops and rows rejected for a null key."""
    changes, commits = _load(spark, tables)
    instants = ch.completed_instants(commits)
    kinds = ch.tagged(valid_changes(changes, commits)).groupBy("commit_time").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k + "s") for k in ("insert", "update", "delete", "noop")]
    )
    rejected = (
        changes.where(F.col("uuid").isNull() & F.col("commit_time").isin(instants))
        .select("commit_time", "change_id").distinct()
        .groupBy("commit_time").agg(F.count(F.lit(1)).alias("rejected"))
    )
    timeline = spark.createDataFrame([(i,) for i in instants], "commit_time string")
    out = timeline.join(kinds, "commit_time", "left").join(rejected, "commit_time", "left")
    return out.select(
        "commit_time",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("inserts", "updates", "deletes", "noops", "rejected")],
    )


def live_record_history(spark: SparkSession, tables: str) -> DataFrame:
    """Number of live records after each completed commit."""
    changes, commits = _load(spark, tables)
    return ch.live_counts(valid_changes(changes, commits), ch.completed_instants(commits))


def record_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every committed version of each record, numbered in commit order."""
    return ch.versions(_valid(spark, tables)).select(
        "uuid", "partitionpath", "commit_time", "version", "op", "ts", "fare"
    )


def stale_update_report(spark: SparkSession, tables: str) -> DataFrame:
    """Committed upserts whose ordering value is older than the version they replaced."""
    return ch.stale_updates(_valid(spark, tables)).select(
        "uuid", "partitionpath", "commit_time", "ts", F.col("prev_ts").alias("previous_ts")
    )


def snapshot_diff(spark: SparkSession, tables: str, t1: str = DIFF_FROM, t2: str = DIFF_TO) -> DataFrame:
    """Records added, removed or changed between instants ``t1`` and ``t2``."""
    return ch.diff(_valid(spark, tables), t1, t2).select("uuid", "partitionpath", "change")


def uncommitted_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Change rows of commits that never completed (inflight, rolled back or unknown)."""
    changes, commits = _load(spark, tables)
    states = commits.select("commit_time", "state")
    done = ch.completed_instants(commits)
    return (
        changes.where(~F.col("commit_time").isin(done))
        .select("change_id", "commit_time", "uuid").dropDuplicates(["change_id"])
        .join(states, "commit_time", "left")
        .select("change_id", "commit_time", "state", "uuid")
    )


def delete_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Records removed by a delete batch and not re-inserted, with the delete's instant."""
    winners = ch.latest(_valid(spark, tables))
    return winners.where(F.col("op") == "delete").select(
        "uuid", "partitionpath", F.col("commit_time").alias("deleted_at")
    )


def quarantine_reason():
    coords = ["rider", "driver", "begin_lat", "begin_lon", "end_lat", "end_lon"]
    missing = F.lit(False)
    for c in coords:
        missing = missing | F.col(c).isNull()
    return (
        F.when(F.col("uuid").isNull(), F.lit("null_key"))
        .when(~F.col("op").isin("upsert", "delete") | F.col("op").isNull(), F.lit("bad_op"))
        .when((F.col("op") == "upsert") & missing, F.lit("null_fields"))
    )


def split_invalid(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) change rows; rejected rows carry a ``reason``."""
    tagged = changes.withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def reject_invalid_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Set rejected change rows aside and upsert the accepted ones; returns what the quarantine table holds."""
    changes, commits = _load(spark, tables)
    accepted, rejected = split_invalid(changes)
    path = run_folder(spark, "trip-quarantine")
    rejected.dropDuplicates(["change_id"]).write.mode("overwrite").parquet(f"{path}/rejected")
    upsert_all(accepted, commits, f"{path}/trips")
    return spark.read.parquet(f"{path}/rejected").select("change_id", "commit_time", "reason")


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "key_requests").withColumn("norm", normalized_key(F.col("uuid")))


def lookup_requested_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Current records for each lookup request, matched on the trimmed, lower-cased uuid."""
    req = _requests(spark, tables).where(F.col("kind") == "lookup").select("request_id", "norm")
    snap = snapshot_read(spark, tables).withColumn("norm", normalized_key(F.col("uuid")))
    return req.join(snap, "norm").select(
        "request_id", "uuid", "partitionpath", "ts", "fare", "_commit_time"
    )


# --- stored tables --------------------------------------------------------------------


def upsert_all(changes: DataFrame, commits: DataFrame, root: str, mode: str = "mor", **options) -> KeyedTable:
    """Apply the valid changes of every completed commit in instant order to a new keyed table."""
    valid = valid_changes(changes, commits)
    # Merge-on-read logs keep every change of a commit and pick winners when read;
    # copy-on-write merges at write time, so its batches are precombined first.
    changes_only = valid.dropDuplicates(["change_id"]) if mode == "mor" else ch.precombine(valid)
    batches = changes_only.select("commit_time", "op", "change_id", *TRIPS.columns).persist()
    table = KeyedTable(changes.sparkSession, root, TRIPS, mode, **options)
    instants = ch.completed_instants(commits)
    try:
        if mode == "mor":
            table.append_commits(batches, instants)
        else:
            for i in instants:
                table.upsert(batches.where(F.col("commit_time") == i).drop("commit_time"), i)
    finally:
        batches.unpersist()
    return table


def build_table(spark: SparkSession, tables: str, mode: str, root: str | None = None,
                **options) -> KeyedTable:
    """The trips table built from all its change batches."""
    return upsert_all(*_load(spark, tables), root or run_folder(spark, f"trips-{mode}"), mode, **options)


def _snapshot_of(table: KeyedTable) -> DataFrame:
    return table.snapshot().select(*SNAPSHOT_COLUMNS)


def trip_table_build_cow(spark: SparkSession, tables: str) -> DataFrame:
    return _snapshot_of(build_table(spark, tables, "cow"))


def trip_table_build_mor(spark: SparkSession, tables: str) -> DataFrame:
    return _snapshot_of(build_table(spark, tables, "mor"))


def upsert_cow(spark: SparkSession, tables: str) -> DataFrame:
    return trip_table_build_cow(spark, tables)


def upsert_mor(spark: SparkSession, tables: str) -> DataFrame:
    return trip_table_build_mor(spark, tables)


def table_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """Create the table from the first commit's rows (precombined, deletes dropped), twice."""
    changes = read_table(spark, tables, "trip_changes").where(F.col("uuid").isNotNull())
    first = changes.agg(F.min("commit_time")).first()[0]
    batch = ch.precombine(changes.where(F.col("commit_time") == first)).drop("commit_time")
    batch = batch.select("op", "change_id", *TRIPS.columns)
    table = KeyedTable(spark, run_folder(spark, "trips-overwrite"), TRIPS, "cow")
    table.overwrite(batch, first)
    table.overwrite(batch, first)
    return _snapshot_of(table)


def compact(spark: SparkSession, tables: str) -> DataFrame:
    """Merge-on-read table compacted twice, read from its newest base alone."""
    table = build_table(spark, tables, "mor")
    t = table.compact()
    table.compact()
    return (table._scan().where((F.col("_kind") == "base") & (F.col("_version") == t))
            .select(*SNAPSHOT_COLUMNS))


def table_compaction_stats(spark: SparkSession, tables: str, every: int = 4) -> DataFrame:
    """What each compaction folds, drops and writes when one follows every few commits."""
    table = build_table(spark, tables, "mor")
    stats = []
    for instant in table.commits()[every - 1 :: every]:
        folded, dropped = table.pending(instant)
        table.compact(instant)
        stats.append((instant, folded, dropped, table.base_files(instant)))
    return spark.createDataFrame(
        stats, "compacted_at string, rows_folded bigint, tombstones_dropped bigint, files_written bigint"
    )


def _kept_changes(table: KeyedTable) -> DataFrame:
    """Stored change rows that a read at or after the horizon can still reach."""
    h = table.horizon()
    scan = table._scan()
    if h is None:
        return scan.where(F.col("_kind") == "delta")
    later = scan.where((F.col("_kind") == "delta") & (F.col("_version") > F.lit(h)))
    base = scan.where((F.col("_kind") == "base") & (F.col("_version") == F.lit(h)))
    return later.unionByName(base)


def retain_commits(spark: SparkSession, tables: str, n: int = 4) -> DataFrame:
    """Changes a table retaining the newest ``n`` commits still holds."""
    table = build_table(spark, tables, "mor")
    table.retain(n)
    return _kept_changes(table).select(
        "change_id",
        F.col("_commit_time").alias("commit_time"),
        F.when(F.col("_deleted"), F.lit("delete")).otherwise(F.lit("upsert")).alias("op"),
        "uuid",
        "partitionpath",
    )


def table_maintenance_job(spark: SparkSession, tables: str, n: int = 4) -> DataFrame:
    """Compact, retain the newest ``n`` commits, then count live records as of each of them."""
    table = build_table(spark, tables, "mor")
    keep = table.commits()[-n:]
    table.compact()
    table.retain(n)
    if len(table.commits()) > n:
        try:
            table.rows(table.commits()[-n - 1])
            raise AssertionError("as-of read before the horizon must fail")
        except HorizonError:
            pass
    counts = [table.snapshot(c).agg(F.count(F.lit(1)).alias("live_records"))
              .select(F.lit(c).alias("as_of"), "live_records") for c in keep]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def erase_requested_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Erase every version of records named by erase requests; return the stored history."""
    table = build_table(spark, tables, "mor")
    erase = _requests(spark, tables).where(F.col("kind") == "erase").select("norm").distinct()
    stored_keys = table._scan().select("uuid").distinct().withColumn("norm", normalized_key(F.col("uuid")))
    keys = stored_keys.join(erase, "norm", "left_semi").select("uuid")
    table.erase(keys)
    return table._scan().where(F.col("_kind") == "delta").select(
        "change_id",
        F.col("_commit_time").alias("commit_time"),
        F.when(F.col("_deleted"), F.lit("delete")).otherwise(F.lit("upsert")).alias("op"),
        "uuid",
        "partitionpath",
    )


def moved_records(live: DataFrame) -> DataFrame:
    """Live rows whose key has a newer live row in another partition, with that one's partition."""
    newest = Window.partitionBy("uuid").orderBy(F.desc("_commit_time"), F.desc("ts"), F.desc("change_id"))
    return (
        live.withColumn("kept_partitionpath", F.first("partitionpath").over(newest))
        .withColumn("place", F.row_number().over(newest))
        .where(F.col("place") > 1)
        .drop("place")
    )


def repair_moved_records(spark: SparkSession, tables: str) -> DataFrame:
    """Delete, in a commit of its own, all but the newest live record of each key; return the deleted ones."""
    table = build_table(spark, tables, "mor")
    path = run_folder(spark, "moved-trips")
    moved_records(table.snapshot()).write.parquet(path)
    stale = spark.read.parquet(path)
    following = datetime.strptime(table.commits()[-1], "%Y%m%d%H%M%S") + timedelta(seconds=1)
    deletes = stale.select(F.lit("delete").alias("op"), "change_id", *TRIPS.columns)
    table.upsert(deletes, following.strftime("%Y%m%d%H%M%S"))
    left = moved_records(table.snapshot()).count()
    if left:
        raise RuntimeError(f"{left} records are still live in several partitions")
    return stale.select("uuid", "partitionpath", "_commit_time", "kept_partitionpath")


def key_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Current records whose key was requested, case and padding ignored, from files sorted by key."""
    path = run_folder(spark, "trips-by-key")
    write_by_key(snapshot_read(spark, tables).withColumn("norm", normalized_key(F.col("uuid"))), path, "norm")
    return read_keys(spark, path, "norm", _requests(spark, tables).select("norm")).select(*SNAPSHOT_COLUMNS)


def partitioned_write(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot written as one folder per partitionpath and read back whole."""
    path = run_folder(spark, "trips-partitioned")
    snapshot_read(spark, tables).write.mode("overwrite").partitionBy("partitionpath").parquet(path)
    return spark.read.schema(_snapshot_schema(spark, tables)).parquet(path).select(*SNAPSHOT_COLUMNS)


def _snapshot_schema(spark: SparkSession, tables: str):
    return snapshot_read(spark, tables).schema


def partition_discovery(spark: SparkSession, tables: str) -> DataFrame:
    """Records per partition, read from the stored table's partition folders."""
    path = run_folder(spark, "trips-discovery")
    snapshot_read(spark, tables).write.mode("overwrite").partitionBy("partitionpath").parquet(path)
    back = spark.read.schema(_snapshot_schema(spark, tables)).parquet(path)
    return back.groupBy("partitionpath").agg(F.count(F.lit(1)).alias("records"))


def sized_write(spark: SparkSession, tables: str, max_bytes: int = 524_288) -> DataFrame:
    """Snapshot written in files of about ``max_bytes`` at most, read back unchanged."""
    path = run_folder(spark, "trips-sized")
    write_sized(snapshot_read(spark, tables), path, max_bytes)
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


#: Records and distinct riders per partition of the external table.
EXTERNAL_COUNTS_SQL = (
    "SELECT partitionpath, COUNT(*) AS records, COUNT(DISTINCT rider) AS riders "
    "FROM {table} GROUP BY partitionpath"
)


def _external(spark: SparkSession, tables: str, name: str) -> str:
    path = run_folder(spark, "trips-export")
    snap = snapshot_read(spark, tables)
    snap.write.mode("overwrite").partitionBy("partitionpath").parquet(path)
    return register_external(spark, name, path, snap.schema, ["partitionpath"])


def external_table(spark: SparkSession, tables: str) -> DataFrame:
    t = _external(spark, tables, "trips_external_counts")
    return spark.sql(EXTERNAL_COUNTS_SQL.format(table=t))


def snapshot_export_external(spark: SparkSession, tables: str) -> DataFrame:
    t = _external(spark, tables, "trips_external")
    return spark.sql(f"SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM {t}")


def store_changes(changes: DataFrame, path: str) -> DataFrame:
    """Store valid changes as Parquet with one folder per commit, and read them back.

    Reads that name instants then open only their commits' folders.
    """
    changes.hint("rebalance", "commit_time").write.partitionBy("commit_time").parquet(path)
    return changes.sparkSession.read.schema(changes.schema).parquet(path)


def incremental_partition_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per-partition totals maintained downstream by consuming increments commit by commit."""
    changes, commits = _load(spark, tables)
    root = run_folder(spark, "trips-totals")
    stored = store_changes(valid_changes(changes, commits), f"{root}/changes")
    stored_bytes = file_sizes(spark, f"{root}/changes").agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    totals = PartitionTotals(spark, root, f"trip_states_{root[-12:]}", buckets=4 + stored_bytes // BUCKET_BYTES)
    instants = ch.completed_instants(commits)
    for instant in [*instants, *instants[-1:]]:
        totals.consume(stored, instant)
    return totals.read()


# --- equivalent SQL ----------------------------------------------------------------------
# Plain SQL statements of what some reads return, over tables named trip_changes and
# trip_commits; used to check the DataFrame jobs against an independent engine.

_VALID_SQL = (
    "WITH v AS (SELECT DISTINCT * FROM trip_changes WHERE uuid IS NOT NULL "
    "AND op IN ('upsert', 'delete') AND commit_time IN "
    "(SELECT commit_time FROM trip_commits WHERE state = 'completed')"
)
_WINNERS_SQL = (
    "), w AS (SELECT *, row_number() OVER (PARTITION BY partitionpath, uuid "
    "ORDER BY commit_time DESC, ts DESC, change_id DESC) AS rn FROM v)"
)
_SNAPSHOT_COLUMNS_SQL = (
    "commit_time AS _commit_time, uuid, partitionpath, ts, rider, driver, fare, "
    "begin_lat, begin_lon, end_lat, end_lon"
)

#: Current version of every live record.
SNAPSHOT_READ_SQL = (
    f"{_VALID_SQL}{_WINNERS_SQL} SELECT {_SNAPSHOT_COLUMNS_SQL} FROM w WHERE rn = 1 AND op = 'upsert'"
)

#: The table as of the default time-travel instant.
TIME_TRAVEL_READ_SQL = (
    f"{_VALID_SQL} AND commit_time <= '{TIME_TRAVEL_AT}'{_WINNERS_SQL} "
    f"SELECT {_SNAPSHOT_COLUMNS_SQL} FROM w WHERE rn = 1 AND op = 'upsert'"
)

#: Records whose winning change is after the default incremental start.
INCREMENTAL_READ_SQL = (
    f"{_VALID_SQL}{_WINNERS_SQL} SELECT {_SNAPSHOT_COLUMNS_SQL} FROM w "
    f"WHERE rn = 1 AND op = 'upsert' AND commit_time > '{INCREMENTAL_AFTER}'"
)

#: Records and fare total per partition of the snapshot.
PARTITION_TOTALS_EQUIVALENT_SQL = (
    f"{_VALID_SQL}{_WINNERS_SQL} SELECT partitionpath, COUNT(*) AS records, SUM(fare) AS fare_total "
    "FROM w WHERE rn = 1 AND op = 'upsert' GROUP BY partitionpath"
)

#: Records removed by a delete and not re-inserted.
DELETED_RECORDS_SQL = (
    f"{_VALID_SQL}{_WINNERS_SQL} SELECT uuid, partitionpath, commit_time AS deleted_at "
    "FROM w WHERE rn = 1 AND op = 'delete'"
)

#: Change rows of commits that never completed.
UNCOMMITTED_CHANGES_SQL = (
    "SELECT DISTINCT c.change_id, c.commit_time, t.state, c.uuid FROM trip_changes c "
    "LEFT JOIN trip_commits t ON c.commit_time = t.commit_time "
    "WHERE c.commit_time NOT IN (SELECT commit_time FROM trip_commits WHERE state = 'completed')"
)

EQUIVALENT_SQL = {
    "snapshot_read": SNAPSHOT_READ_SQL,
    "time_travel_read": TIME_TRAVEL_READ_SQL,
    "incremental_read": INCREMENTAL_READ_SQL,
    "sql_view": PARTITION_TOTALS_EQUIVALENT_SQL,
    "delete_by_key": DELETED_RECORDS_SQL,
    "uncommitted_changes": UNCOMMITTED_CHANGES_SQL,
}

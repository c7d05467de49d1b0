"""The last state of every record of a keyed table, stored in buckets by record.

A job that follows a table commit by commit asks what the records of a new
batch were before it. The states lie in a bucketed table, so that only the
batch is shuffled to answer that, however many records there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.changes import BEGINNING, TRIPS, TableSpec, latest, tag_batch

#: Hash of a record, by which its states are bucketed.
BUCKETED_BY = "record_hash"


class RecordState:
    """States of records in the catalog table ``name``, whose files lie under ``path``.

    Each batch adds one row per record it touches: the record's columns,
    ``commit_time``, ``live`` and the columns named in ``values``. A batch that is
    added again after a failure changes nothing. The number of buckets is fixed
    when the table is made; choose it so that a bucket fits a task.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, spec: TableSpec = TRIPS, values: tuple[str, ...] = (), buckets: int = 32):
        if spec.late_loses:
            raise ValueError("states are only kept for tables in which the latest commit wins")
        self.spark, self.name, self.path, self.spec = spark, name, path, spec
        self.values, self.buckets = values, buckets

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def add(self, changes: DataFrame) -> None:
        """Store what ``changes``, of one or more commits, make of the records they touch."""
        states = latest(changes, self.spec).select(
            F.xxhash64(*self.spec.record).alias(BUCKETED_BY), *self.spec.record, "commit_time", (F.col("op") == "upsert").alias("live"), *self.values
        )
        # Dealt like the buckets, so that each batch adds at most one file to a bucket.
        writer = states.repartition(self.buckets, BUCKETED_BY).write.mode("append").format("parquet")
        writer.bucketBy(self.buckets, BUCKETED_BY).option("path", self.path).saveAsTable(self.name)

    def _last(self, after: str, upto: str) -> Column:
        """A record's last state after one instant and up to another; null if there is none."""
        at = F.col("commit_time")
        return F.max_by(F.struct("live", *self.values), F.when((at > F.lit(after)) & (at <= F.lit(upto)), at))

    def changed(self, after: str, upto: str) -> DataFrame:
        """Records with changes after one instant and up to another: structs ``was`` and ``now`` hold their states at both.

        ``was`` is null for records that were unknown.
        """
        states = self.spark.table(self.name).where(F.col("commit_time") <= F.lit(upto))
        touched = states.join(states.where(F.col("commit_time") > F.lit(after)).select(BUCKETED_BY), BUCKETED_BY, "left_semi")
        found = touched.groupBy(BUCKETED_BY, *self.spec.record).agg(self._last(BEGINNING, after).alias("was"), self._last(after, upto).alias("now"))
        return found.where("now is not null")

    def before(self, batch: DataFrame, instant: str) -> DataFrame:
        """Live records just before ``instant``, of those that ``batch`` may touch."""
        states = self.spark.table(self.name).where(F.col("commit_time") < F.lit(instant))
        touched = states.join(batch.select(F.xxhash64(*self.spec.record).alias(BUCKETED_BY)), BUCKETED_BY, "left_semi")
        found = touched.groupBy(BUCKETED_BY, *self.spec.record).agg(self._last(BEGINNING, instant).alias("was"))
        return found.where("was.live").select(*self.spec.record)

    def tagged(self, batch: DataFrame, instant: str) -> DataFrame:
        """A precombined batch of commit ``instant``, each change as insert, update, delete or noop."""
        return tag_batch(batch, self.before(batch, instant), self.spec)

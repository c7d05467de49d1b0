"""Keyed, versioned Parquet tables: upsert, delete, time travel, compaction, retention, erasure.

A table is a folder of ordinary Parquet with a single writer::

    <root>/_timeline/entry-<seq>/part-*.json     one row per action, in order
    <root>/data/_gen=<g>/_kind=<kind>/_version=<instant>/<partition=value>/part-*.parquet

* ``_kind=delta`` (merge-on-read) holds one commit's precombined changes,
  deletes as tombstones (``_deleted`` true).
* ``_kind=full`` (copy-on-write) holds the merged rows of each partition the
  commit touched; a reader takes each partition's newest version. The
  commit's own tombstones stay, so an emptied partition still hides its past.
* ``_kind=base`` holds a merged state without tombstones, written by
  compaction (state at the newest commit) or retention (state at the horizon).

A commit counts once its timeline entry exists; the entry is written after the
data, so a failed write is invisible and is overwritten when replayed. A commit
that carries a batch id already in the timeline is skipped, which makes stream
replays idempotent. Untouched rows keep their ``_commit_time`` through merges,
compaction and retention, which is what incremental reads rely on.

Nothing is physically deleted: retention and erasure write new folders and a
timeline entry after which readers no longer look at the superseded ones.
Removing superseded folders is left to the storage's lifecycle rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.utils import AnalysisException

from fleetlake.operators.changes import TRIPS, TableSpec

TIMELINE_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("action", StringType()),
        StructField("instant", StringType()),
        StructField("batch_id", StringType()),
        StructField("gen", LongType()),
        StructField("rows", LongType()),
        StructField("partitions", ArrayType(StringType())),
    ]
)

META = ["_commit_time", "_record_key", "_partition_path", "_deleted"]


class HorizonError(ValueError):
    """An as-of read older than the retention horizon."""


@dataclass
class Entry:
    seq: int
    action: str
    instant: str
    batch_id: str | None
    gen: int
    rows: int | None
    partitions: list[str | None] | None


def stamp(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored form of changes: record metadata columns plus the record's own columns.

    ``_record_key`` is the key (JSON of the key columns when composite) and
    ``_partition_path`` the partition value(s) as text, null kept.
    """
    key = (
        F.col(spec.key[0]).cast("string") if len(spec.key) == 1
        else F.to_json(F.struct(*spec.key))
    )
    if not spec.partition_by:
        ppath = F.lit(None).cast("string")
    elif len(spec.partition_by) == 1:
        ppath = F.col(spec.partition_by[0]).cast("string")
    else:
        ppath = F.concat_ws("/", *[F.col(c).cast("string") for c in spec.partition_by])
    cols = [c for c in changes.columns if c not in ("op", "commit_time", *META)]
    return changes.select(
        F.col("commit_time").alias("_commit_time"),
        key.alias("_record_key"),
        ppath.alias("_partition_path"),
        (F.col("op") == "delete").alias("_deleted"),
        *cols,
    )


def _merge(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Newest stored row per record (``_commit_time``, then ordering value, then tie-breaker)."""
    order = [F.col("_commit_time").desc(), F.col(spec.order_by).desc_nulls_last()]
    if spec.late_loses:
        order.reverse()
    if spec.tie_breaker in rows.columns:
        order.append(F.col(spec.tie_breaker).desc_nulls_last())
    w = Window.partitionBy(*spec.record).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _pvalue(row, spec: TableSpec):
    return row[0] if len(spec.partition_by) == 1 else "\u0001".join(map(str, row))


class KeyedTable:
    """One keyed table under ``root``; ``mode`` is ``cow`` or ``mor``.

    ``bloom_key`` writes a Parquet Bloom filter on a single-column key. Each
    filter is sized by Parquet's defaults per file, so turn it on only for
    tables with few, large files and frequent point lookups. ``unique_batches``
    promises that no batch repeats a record, so that one commit is read without a merge.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec = TRIPS, mode: str = "mor",
                 max_records_per_file: int | None = None, bloom_key: bool = False, unique_batches: bool = False):
        if mode not in ("cow", "mor"):
            raise ValueError("mode is 'cow' or 'mor'")
        if spec.partition_by and len(spec.partition_by) > 1 and mode == "cow":
            raise ValueError("copy-on-write tables take at most one partition column")
        self.spark, self.root, self.spec, self.mode = spark, root.rstrip("/"), spec, mode
        self.max_records_per_file = max_records_per_file
        self.bloom_key = bloom_key
        self.unique_batches = unique_batches
        self._timeline: list[Entry] | None = None
        self._schema: StructType | None = None

    # --- timeline ----------------------------------------------------------------

    def entries(self) -> list[Entry]:
        """Every timeline entry, in order."""
        if self._timeline is None:
            try:
                rows = (
                    self.spark.read.schema(TIMELINE_SCHEMA)
                    .option("recursiveFileLookup", "true")
                    .json(f"{self.root}/_timeline").collect()
                )
            except AnalysisException:
                rows = []
            self._timeline = sorted(
                (Entry(r.seq, r.action, r.instant, r.batch_id, r.gen or 0, r.rows,
                       list(r.partitions) if r.partitions is not None else None) for r in rows),
                key=lambda e: e.seq,
            )
        return self._timeline

    def timeline(self) -> list[Entry]:
        """Entries since the table was last created or replaced."""
        es = self.entries()
        resets = [i for i, e in enumerate(es) if e.action == "reset"]
        return es[resets[-1]:] if resets else es

    def _append_entry(self, action: str, instant: str, batch_id=None, gen=None, rows=None,
                      partitions=None) -> Entry:
        es = self.entries()
        e = Entry(len(es) + 1, action, instant, batch_id,
                  self.generation() if gen is None else gen, rows, partitions)
        self.spark.createDataFrame(
            [(e.seq, e.action, e.instant, e.batch_id, e.gen, e.rows, e.partitions)], TIMELINE_SCHEMA
        ).coalesce(1).write.mode("overwrite").json(f"{self.root}/_timeline/entry-{e.seq:010d}")
        es.append(e)
        return e

    def commits(self) -> list[str]:
        """Instants of the table's commits, ascending."""
        return sorted(e.instant for e in self.timeline() if e.action == "commit")

    def generation(self) -> int:
        """Generation of the data folders readers use; erasure and replacement start a new one."""
        es = self.entries()
        return es[-1].gen if es else 0

    def horizon(self) -> str | None:
        h = [e.instant for e in self.timeline() if e.action == "clean"]
        return max(h) if h else None

    def has_batch(self, batch_id) -> bool:
        return batch_id is not None and any(
            e.batch_id == str(batch_id) for e in self.timeline() if e.action == "commit"
        )

    # --- paths and schema ---------------------------------------------------------

    def _data(self, gen: int | None = None) -> str:
        return f"{self.root}/data/_gen={self.generation() if gen is None else gen}"

    def _folder(self, kind: str, instant: str, gen: int | None = None) -> str:
        return f"{self._data(gen)}/_kind={kind}/_version={instant}"

    def _write(self, rows: DataFrame, path: str) -> int:
        """Write ``rows`` to one version folder; returns the row count.

        Rows with a null record key make the write fail before it is committed.
        """
        obs = Observation()
        null_key = F.lit(False)
        for k in self.spec.key:
            null_key = null_key | F.col(k).isNull()
        rows = rows.observe(obs, F.count(F.lit(1)).alias("rows"),
                            F.count(F.when(null_key, 1)).alias("null_keys"))
        w = rows.write.mode("overwrite").option("compression", "zstd")
        if self.max_records_per_file:
            w = w.option("maxRecordsPerFile", str(self.max_records_per_file))
        if self.bloom_key and len(self.spec.key) == 1:
            w = w.option(f"parquet.bloom.filter.enabled#{self.spec.key[0]}", "true")
        if self.spec.partition_by:
            w = w.partitionBy(*self.spec.partition_by)
        w.parquet(path)
        self._remember_schema(rows.schema)
        m = obs.get
        if m["null_keys"]:
            raise ValueError(f"{m['null_keys']} rows with a null record key; nothing committed")
        return int(m["rows"])

    def _remember_schema(self, written: StructType) -> None:
        """Widen the cached stored schema by the columns of a frame just written."""
        parts = ("_gen", "_kind", "_version", *self.spec.partition_by)
        known = self._schema
        data = [f for f in (known.fields if known else []) if f.name not in parts]
        names = {f.name for f in data}
        data += [f for f in written.fields if f.name not in names and f.name not in parts]
        self._schema = StructType(
            data + [StructField(c, StringType()) for c in (*self.spec.partition_by, *parts[:3])]
        )

    def _stored_schema(self) -> StructType | None:
        if self._schema is None:
            try:
                s = (self.spark.read.option("mergeSchema", "true")
                     .option("basePath", f"{self.root}/data").parquet(self._data()).schema)
            except AnalysisException:
                return None
            parts = ("_gen", "_kind", "_version", *self.spec.partition_by)
            fields = [f for f in s.fields if f.name not in parts]
            fields += [StructField(c, StringType()) for c in (*self.spec.partition_by, *parts[:3])]
            self._schema = StructType(fields)
        return self._schema

    def _scan(self, gen: int | None = None) -> DataFrame:
        schema = self._stored_schema()
        if schema is None:
            raise AnalysisException("table has no data")
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/data")
                .parquet(self._data(gen)))

    # --- reads --------------------------------------------------------------------

    def rows(self, instant: str | None = None, partitions: list | None = None,
             keep_deleted: bool = False) -> DataFrame:
        """Stored rows live at ``instant`` (default: newest), metadata columns included."""
        commits = self.commits()
        if not commits:
            raise ValueError(f"table {self.root} has no commits")
        t = instant or commits[-1]
        h = self.horizon()
        if h is not None and t < h:
            raise HorizonError(f"instant {t} is older than the retained horizon {h}")
        scan = self._scan()
        if self.mode == "mor":
            df = self._mor_rows(scan, t)
        else:
            df = self._cow_rows(scan, t, partitions)
        if partitions is not None and self.spec.partition_by:
            df = df.where(self._partition_filter(partitions))
        if not keep_deleted:
            df = df.where(~F.col("_deleted"))
        return df.drop("_gen", "_kind", "_version")

    def _partition_filter(self, partitions: list):
        c = F.col(self.spec.partition_by[0])
        vals = [p for p in partitions if p is not None]
        cond = c.isin(vals) if vals else F.lit(False)
        if any(p is None for p in partitions):
            cond = cond | c.isNull()
        return cond

    def _bases(self, t: str) -> list[str]:
        return sorted(e.instant for e in self.timeline()
                      if e.action in ("compaction", "clean") and e.instant <= t)

    def _mor_rows(self, scan: DataFrame, t: str) -> DataFrame:
        bases = self._bases(t)
        b = bases[-1] if bases else None
        deltas = [e.instant for e in self.timeline() if e.action == "commit"
                  and e.instant <= t and (b is None or e.instant > b) and e.rows != 0]
        cond = F.col("_kind").eqNullSafe("delta") & F.col("_version").isin(deltas)
        if b is not None:
            cond = cond | (F.col("_kind").eqNullSafe("base") & (F.col("_version") == b))
        merged = self.unique_batches and len(deltas) + len(bases[-1:]) == 1
        return scan.where(cond) if merged else _merge(scan.where(cond), self.spec)

    def _cow_rows(self, scan: DataFrame, t: str, partitions: list | None) -> DataFrame:
        newest: dict = {}
        for e in self.timeline():
            if e.action == "commit" and e.instant <= t:
                for p in [None] if e.partitions is None else e.partitions:
                    newest[p] = max(newest.get(p, e.instant), e.instant)
        if partitions is not None:
            want = set(partitions)
            newest = {p: v for p, v in newest.items() if p in want}
        pairs = self.spark.createDataFrame([(v, p) for p, v in newest.items()], "_v string, _p string")
        match = F.col("_version") == F.col("_v")
        if self.spec.partition_by:
            match = match & F.col(self.spec.partition_by[0]).eqNullSafe(F.col("_p"))
        full = scan.where((F.col("_kind") == "full") & F.col("_version").isin(sorted(set(newest.values()))))
        return full.join(F.broadcast(pairs), match, "left_semi")

    def snapshot(self, instant: str | None = None) -> DataFrame:
        """Live rows at ``instant`` without the ``_deleted`` flag."""
        return self.rows(instant).drop("_deleted")

    def incremental(self, begin: str, end: str | None = None) -> DataFrame:
        """Current version of records whose newest change is after ``begin``; deletes omitted.

        Where changes are stored as such and the later commit wins, only folders after ``begin`` are read.
        """
        rows = self.snapshot(end)
        if self.mode == "mor" and not self.spec.late_loses:
            t = end or self.commits()[-1]
            newer = [e.instant for e in self.timeline() if e.action == "commit" and begin < e.instant <= t and e.rows != 0]
            changes = self._scan().where((F.col("_kind") == "delta") & F.col("_version").isin(newer))
            rows = _merge(changes, self.spec).where(~F.col("_deleted")).select(rows.columns)
        return rows.where(F.col("_commit_time") > F.lit(begin))

    # --- writes -------------------------------------------------------------------

    def overwrite(self, batch: DataFrame, instant: str) -> None:
        """Create or replace the table with one precombined batch as its first commit."""
        rows = stamp(batch.withColumn("commit_time", F.lit(instant)), self.spec).where(~F.col("_deleted"))
        gen = max((e.gen for e in self.entries()), default=-1) + 1
        kind = "full" if self.mode == "cow" else "delta"
        parts = self._touched(rows) if self.mode == "cow" else None
        n = self._write(rows, self._folder(kind, instant, gen))
        self._append_entry("reset", instant, gen=gen)
        self._append_entry("commit", instant, gen=gen, rows=n, partitions=parts)

    def _touched(self, rows: DataFrame) -> list | None:
        if not self.spec.partition_by:
            return None
        return [_pvalue(r, self.spec) for r in rows.select(*self.spec.partition_by).distinct().collect()]

    def upsert(self, batch: DataFrame, instant: str, batch_id=None) -> bool:
        """Apply one precombined batch of changes (``op`` upsert/delete) as commit ``instant``.

        Returns False when the batch id was already committed (a replay).
        """
        if self.has_batch(batch_id):
            return False
        commits = self.commits()
        if commits and instant <= commits[-1]:
            raise ValueError(f"instant {instant} does not follow {commits[-1]}")
        rows = stamp(batch.withColumn("commit_time", F.lit(instant)), self.spec)
        if self.mode == "mor" or not commits:
            kind = "delta" if self.mode == "mor" else "full"
            parts = self._touched(rows) if self.mode == "cow" else None
            n = self._write(rows, self._folder(kind, instant))
            self._append_entry("commit", instant, batch_id=None if batch_id is None else str(batch_id),
                               rows=n, partitions=parts)
            return True
        parts = self._touched(rows)
        current = self.rows(partitions=parts)
        merged = _merge(current.unionByName(rows, allowMissingColumns=True), self.spec)
        n = self._write(merged, self._folder("full", instant))
        self._append_entry("commit", instant, batch_id=None if batch_id is None else str(batch_id),
                           rows=n, partitions=parts)
        return True

    def append_commits(self, batches: DataFrame, instants: list[str]) -> None:
        """Merge-on-read bulk load: commit each instant's precombined changes at once.

        ``batches`` holds changes of several commits with their ``commit_time``.
        One partitioned write puts every commit in its own version folder; the
        timeline entries are written after it, in instant order.
        """
        if self.mode != "mor":
            raise ValueError("bulk append needs a merge-on-read table")
        commits = self.commits()
        todo = sorted(i for i in instants if not commits or i > commits[-1])
        if not todo:
            return
        rows = stamp(batches.where(F.col("commit_time").isin(todo)), self.spec)
        rows = rows.withColumn("_kind", F.lit("delta")).withColumn("_version", F.col("_commit_time"))
        null_key = F.lit(False)
        for k in self.spec.key:
            null_key = null_key | F.col(k).isNull()
        if not rows.where(null_key).isEmpty():
            raise ValueError("rows with a null record key; nothing written")
        folders = ["_kind", "_version", *self.spec.partition_by]
        # One task gathers each folder's rows; a folder with very many is split.
        rows = rows.hint("rebalance", *[F.col(c) for c in folders])
        # Only this load's folders are replaced, so a repeated load adds nothing twice.
        w = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        if self.bloom_key and len(self.spec.key) == 1:
            w = w.option(f"parquet.bloom.filter.enabled#{self.spec.key[0]}", "true")
        w.partitionBy(*folders).parquet(self._data())
        self._remember_schema(rows.drop("_kind", "_version").schema)
        es = self.entries()
        gen = self.generation()
        new = [Entry(len(es) + j + 1, "commit", i, None, gen, None, None) for j, i in enumerate(todo)]
        self.spark.createDataFrame(
            [(e.seq, e.action, e.instant, e.batch_id, e.gen, e.rows, e.partitions) for e in new],
            TIMELINE_SCHEMA,
        ).coalesce(1).write.mode("overwrite").json(f"{self.root}/_timeline/entry-{new[0].seq:010d}")
        es.extend(new)

    def compact(self, instant: str | None = None) -> str | None:
        """Fold the changes up to ``instant`` (default: newest) into a new base.

        Copy-on-write tables are merged at every commit and need no compaction.
        An instant that already has a base keeps it: a folder in use is never rewritten.
        """
        if self.mode == "cow":
            return None
        t = instant or self.commits()[-1]
        if t in self._bases(t):
            return t
        self._write(self._gathered(self.rows(t)), self._folder("base", t))
        self._append_entry("compaction", t)
        return t

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rows of one partition in few tasks, so that it gets few files; a large one is split."""
        return rows.hint("rebalance", *map(F.col, self.spec.partition_by))

    def pending(self, instant: str) -> tuple[int, int]:
        """What compaction at ``instant`` folds: stored changes since the last base, and deleted records."""
        bases = self._bases(instant)
        after = F.col("_version") > bases[-1] if bases else F.lit(True)
        changes = self._scan().where((F.col("_kind") == "delta") & after & (F.col("_version") <= instant))
        return changes.count(), self.rows(instant, keep_deleted=True).where("_deleted").count()

    def base_files(self, instant: str) -> int:
        """Number of data files in the base that compaction wrote at ``instant``."""
        return len(self.spark.read.schema(self._stored_schema()).parquet(self._folder("base", instant)).inputFiles())

    def retain(self, n: int) -> str | None:
        """Keep what the newest ``n`` commits need; reads before the horizon then fail.

        The horizon ``h`` is the n-th newest commit. The state at ``h`` becomes a
        base (so rows untouched since older commits survive); later commits stay.
        """
        commits = self.commits()
        if len(commits) < n:
            return None
        h = commits[-n]
        if self.mode == "mor" and h not in self._bases(h):
            self._write(self._gathered(self.rows(h)), self._folder("base", h))
        self._append_entry("clean", h)
        return h

    def erase(self, keys: DataFrame) -> int:
        """Remove every stored version of the records whose key is in ``keys``.

        ``keys`` has the key columns. All retained folders are rewritten into a new
        generation through a ``left_anti`` join, so no past or present read returns them.
        """
        old = self._scan()
        gen = self.generation() + 1
        kept = old.join(keys, list(self.spec.key), "left_anti")
        parts = ["_kind", "_version", *self.spec.partition_by]
        kept.drop("_gen").write.mode("overwrite").partitionBy(*parts).parquet(self._data(gen))
        self._schema = None
        self._append_entry("rewrite", self.commits()[-1], gen=gen)
        return gen

    def export(self, path: str, instant: str | None = None) -> DataFrame:
        """Write the snapshot at ``instant`` as plain partition folders under ``path``."""
        snap = self.snapshot(instant)
        w = snap.write.mode("overwrite")
        if self.spec.partition_by:
            w = w.partitionBy(*self.spec.partition_by)
        w.parquet(path)
        return snap

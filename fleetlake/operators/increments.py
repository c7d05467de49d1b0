"""Downstream totals kept current by consuming a keyed table's changes.

Each consumption reads only the changes after the last consumed instant, takes
off what their records added to the totals before, and adds what they do now.
The totals are stored together with the consumed instant, one folder per
instant, so a replayed increment is recognised and changes nothing. Sums are
exact decimals, so the maintained totals equal a full recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetlake.operators.changes import BEGINNING, TRIPS, TableSpec
from fleetlake.operators.record_state import RecordState

_SUM = "decimal(38,6)"


class PartitionTotals:
    """Live records, total and number of non-null values per partition of a keyed table.

    Totals lie under ``root``. The catalog table ``states`` remembers what each record last added.
    """

    def __init__(self, spark: SparkSession, root: str, states: str, spec: TableSpec = TRIPS, value: str = "fare", buckets: int = 32):
        self.spark, self.root, self.value = spark, root.rstrip("/"), value
        self.part = spec.partition_by[0]
        self.records = RecordState(spark, states, f"{self.root}/records", spec, (value,), buckets)

    def _stored(self) -> tuple[str, DataFrame | None]:
        try:
            totals = self.spark.read.parquet(f"{self.root}/totals")
        except AnalysisException:
            return BEGINNING, None
        last = totals.agg(F.max("consumed")).first()[0]
        return last or BEGINNING, totals.where(F.col("consumed") == last).select(self.part, "records", "total", "valued")

    def _shares(self, changed: DataFrame) -> DataFrame:
        """What changed records take off their partition as they were, and add to it as they are."""

        def share(state: str, sign: int):
            value = F.col(f"{state}.{self.value}").cast(_SUM)
            return F.when(F.col(f"{state}.live"), F.struct(
                F.lit(sign).cast("long").alias("records"), (F.coalesce(value, F.lit(0)) * sign).cast(_SUM).alias("total"),
                F.when(value.isNull(), 0).otherwise(sign).cast("long").alias("valued"),
            ))

        return changed.select(self.part, F.inline(F.array_compact(F.array(share("was", -1), share("now", 1)))))

    def consume(self, changes: DataFrame, instant: str) -> bool:
        """Fold valid ``changes`` up to ``instant`` into the totals; False if they already are."""
        last, totals = self._stored()
        if instant <= last:
            return False
        if totals is not None and not self.records.exists():
            raise RuntimeError(f"table {self.records.name} is missing; it holds what each record added to the totals")
        self.records.add(changes.where((F.col("commit_time") > F.lit(last)) & (F.col("commit_time") <= F.lit(instant))))
        parts = self._shares(self.records.changed(last, instant))
        merged = (parts if totals is None else parts.union(totals)).groupBy(self.part).agg(
            F.sum("records").alias("records"), F.sum("total").cast(_SUM).alias("total"), F.sum("valued").alias("valued")
        )
        # Emptied partitions stay as zeros: they carry the instant even if no record is left.
        merged.select("*", F.lit(instant).alias("consumed")).write.mode("overwrite").parquet(f"{self.root}/totals/consumed_at={instant}")
        return True

    def read(self) -> DataFrame:
        """Current totals: records, and the total of their values (null if none has one)."""
        _, totals = self._stored()
        if totals is None:
            raise RuntimeError("nothing has been consumed yet")
        total = F.when(F.col("valued") > 0, F.col("total").cast("double")).alias(f"{self.value}_total")
        return totals.where("records > 0").select(self.part, "records", total)

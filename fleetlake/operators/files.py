"""File layout helpers: size-bounded writes and external tables over partition folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows written on their own to learn how many bytes a row takes.
SAMPLE_ROWS = 20_000

#: Requested keys up to which a lookup is pushed into the scan; more are joined.
PUSHED_KEYS = 100


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Rows and bytes of each Parquet data file under ``path``."""
    return spark.read.parquet(path).groupBy("_metadata.file_path").agg(F.count("*").alias("rows"), F.first("_metadata.file_size").alias("bytes"))


def write_sized(df: DataFrame, path: str, max_bytes: int, fill: float = 0.8) -> int:
    """Write ``df`` as Parquet files of about ``max_bytes`` at most; returns rows per file.

    Spark bounds files by rows, so a small sample is written beside ``path`` first
    to see what a row takes. Only if rows turn out much larger than the sampled
    ones, so that a file exceeds twice the limit, is the table written again.
    """
    spark, sample = df.sparkSession, f"{path}-sample"
    df.limit(SAMPLE_ROWS).coalesce(1).write.mode("overwrite").parquet(sample)
    seen = file_sizes(spark, sample)
    while True:
        size = seen.agg(F.max(F.col("bytes") / F.col("rows"))).first()[0]
        rows_per_file = max(1, int(max_bytes * fill / size)) if size else 1
        df.write.mode("overwrite").option("maxRecordsPerFile", str(rows_per_file)).parquet(path)
        seen = file_sizes(spark, path).where(F.col("bytes") > 2 * max_bytes)
        if rows_per_file == 1 or seen.isEmpty():
            return rows_per_file


def write_by_key(df: DataFrame, path: str, key: str) -> None:
    """Write ``df`` as files sorted by ``key``, each with its range of keys and a Bloom filter over them."""
    sorted_ = df.repartitionByRange(key).sortWithinPartitions(key)
    sorted_.write.mode("overwrite").option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path)


def read_keys(spark: SparkSession, path: str, key: str, wanted: DataFrame) -> DataFrame:
    """Rows under ``path`` whose ``key`` is among ``wanted`` (one column).

    A few keys are pushed into the scan, which then skips files and row groups by
    their key ranges and Bloom filters. Many keys would hit every file anyway and are joined.
    """
    rows, wanted = spark.read.parquet(path), wanted.toDF("_wanted").where("_wanted is not null").distinct()
    few = [r[0] for r in wanted.limit(PUSHED_KEYS + 1).collect()]
    if len(few) > PUSHED_KEYS:
        return rows.join(wanted, rows[key] == F.col("_wanted"), "left_semi")
    # One comparison per key: from ten values on, a single IN is pushed as its range only.
    return rows.where(reduce(lambda a, b: a | b, [F.col(key) == k for k in few], F.lit(False)))


def register_external(spark: SparkSession, name: str, path: str, schema: StructType,
                      partition_by: list[str]) -> str:
    """Expose Parquet partition folders under ``path`` as an unmanaged table ``name``.

    The table is (re)created over the location and its partitions recovered from
    the folder names, so every folder, the null-value one included, is visible.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet "
        + (f"PARTITIONED BY ({parts}) " if partition_by else "")
        + f"LOCATION '{path}'"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return name

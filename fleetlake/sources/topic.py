"""Topic records: the transport schema, batch and streaming readers, decoding.

A topic record has the columns of Spark's Kafka source. On a cluster the stream
comes from ``readStream.format("kafka")``; landed topic data (Parquet files with
the same columns) is read with the file source, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

#: Columns of a decoded topic record. The offset stays 64-bit.
TRANSPORT_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

TRANSPORT_COLUMNS = [f.name for f in TRANSPORT_SCHEMA.fields]

#: Identity of a topic record.
RECORD_ID = ["topic", "partition", "offset"]

#: Parts per core into which records are dealt before copies are removed.
PARTS_PER_CORE = 16


def decode_message(df: DataFrame) -> DataFrame:
    """Cast raw transport records to typed columns.

    Key and value become text (binary input is decoded as UTF-8, text passes
    unchanged, null stays null); partition becomes int; the offset is widened,
    never narrowed, to bigint; the timestamp is kept as a timestamp.
    """
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def dealt_out(records: DataFrame) -> DataFrame:
    """``records`` on all cores. Every job parses their JSON text, and a scan of few files would leave most cores idle."""
    cores = records.sparkSession.sparkContext.defaultParallelism
    return records if records.rdd.getNumPartitions() >= cores else records.repartition(cores)


def distinct_records(records: DataFrame) -> DataFrame:
    """Each topic record once, in tasks of even size however few and large the files are.

    Copies go before their text is parsed: a parsed message is much larger than its text.
    A task sorts its records, so a large topic needs many parts; Spark joins those that are small.
    """
    spark = records.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    return records.hint("rebalance", parts, *map(F.col, RECORD_ID)).dropDuplicates(RECORD_ID)


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Landed topic records of ``<folder>/messages.parquet``, dealt out to all cores."""
    return dealt_out(spark.read.parquet(f"{folder.rstrip('/')}/messages.parquet"))


def _stream_glob(path: str) -> str:
    # The file stream source watches folders or glob patterns; a single landed
    # file is turned into a one-file pattern.
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return path[:-1] + "[t]"
    return path


def read_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream landed topic records, oldest files first, with the transport schema.

    New files are picked up as they land; gaps in offsets are simply absent rows.
    """
    reader = spark.readStream.schema(TRANSPORT_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return decode_message(reader.parquet(_stream_glob(path)))


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset, tolerating lost offsets.

    Needs the Spark Kafka connector on the classpath. Security and endpoint
    settings come from ``options`` or the session configuration, never from code.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return decode_message(reader.load())

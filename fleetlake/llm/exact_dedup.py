"""Exact deduplication by sorting content.

Sampled splitters range-partition the normalised texts, each task sorts its
range (spilling to disk where needed), and equal texts become neighbours. A
full comparison of neighbours marks the runs of equal texts. A run of any size
may stretch over many partitions: the two outermost runs of each partition are
stitched to those of the next one afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import run_folder
from fleetlake.llm.text_arrays import limit_batches

#: Characters of a text that splitters compare before its digest decides. Keeps
#: the sample that the driver draws small, however long the texts are.
SPLITTER_CHARS = 32


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def row_key(identifier: Column, digest: Column) -> Column:
    """Equal for rows that repeat both the identifier and the text."""
    return F.concat_ws(":", digest, identifier.cast("string"))


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the one before it and number the runs of equal ones."""
    ids, digests, new, first, last = [], [], [], None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("text")
        differs = np.ones(len(text), bool)
        differs[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        differs[0] = last is None or text[0].as_py() != last
        first = text[0].as_py() if first is None else first
        last = text[-1].as_py()
        ids.append(batch.column("id"))
        digests.append(batch.column("digest"))
        new.append(differs)
    if not ids:
        return
    ids, digests, new = pa.chunked_array(ids).combine_chunks(), pa.chunked_array(digests).combine_chunks(), np.concatenate(new)
    starts = np.flatnonzero(new)
    run = np.cumsum(new) - 1
    size = np.diff(np.append(starts, len(new)))
    n = len(new)
    for a in range(0, n, 50_000):
        b = min(n, a + 50_000)
        edge = lambda text, at: pa.array([text if i == at else None for i in range(a, b)], pa.string()) if a <= at < b else pa.nulls(b - a, pa.string())
        yield pa.RecordBatch.from_arrays(
            [
                ids[a:b], ids.take(pa.array(starts[run[a:b]])), pa.array(size[run[a:b]], pa.int64()), pa.array(new[a:b]), digests[a:b],
                pa.array(np.full(b - a, TaskContext.get().partitionId()), pa.int32()), pa.array(run[a:b], pa.int64()), edge(first, 0), edge(last, n - 1),
            ],
            ["id", "keep_id", "group_size", "kept", "digest", "part", "run", "first_text", "last_text"],
        )


def _stitch(rows: DataFrame) -> DataFrame:
    """Final identifier and size of the runs at partition edges: two rows a partition at most."""
    edges = rows.where("first_text is not null or last_text is not null").groupBy("part").agg(
        F.max("first_text").alias("first_text"),
        F.max("last_text").alias("last_text"),
        F.max(F.when(F.col("first_text").isNotNull(), F.struct("run", "keep_id", "group_size"))).alias("head"),
        F.max(F.when(F.col("last_text").isNotNull(), F.struct("run", "keep_id", "group_size"))).alias("tail"),
    )
    order = edges.select("part", F.lag("part").over(Window.orderBy("part")).alias("previous"))
    before = edges.select(F.col("part").alias("previous"), F.col("last_text").alias("text_before"))
    edges = edges.join(order, "part").join(before, "previous", "left").withColumn(
        "continues", F.coalesce(F.col("first_text") == F.col("text_before"), F.lit(False))
    )
    runs = edges.select("part", "continues", "head.*").union(
        edges.where("tail.run > 0").select("part", F.lit(False), "tail.*")
    )
    chain = runs.withColumn("chain", F.sum((~F.col("continues")).cast("long")).over(Window.orderBy("part", "run")))
    whole = chain.groupBy("chain").agg(
        F.min(F.struct("part", "run", "keep_id")).alias("top"), F.sum("group_size").alias("chain_size")
    )
    return chain.join(whole, "chain").select(
        "part", "run", "continues", F.col("top.keep_id").alias("chain_keep_id"), "chain_size"
    )


def find_exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after each run of ASCII white space became one
    space; null counts as empty. The row with the smallest identifier stays (null
    identifiers come last); of rows that repeat it too, one stays. Other columns
    are not read. An empty table gives no rows.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    text = documents.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    keyed = text.select("id", "text", F.sha2("text", 256).alias("digest"), F.substring("text", 1, SPLITTER_CHARS).alias("start"))
    order = [F.col("start"), F.col("digest"), F.col("id").asc_nulls_last()]
    id_type = documents.schema[id_col].dataType.simpleString()
    marked = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text", "digest").mapInArrow(
        _mark_runs,
        f"id {id_type}, keep_id {id_type}, group_size long, kept boolean, digest string, part int, run long, first_text string, last_text string",
    )
    folder = run_folder(spark, "exact-dedup")
    marked.write.parquet(folder)
    rows = spark.read.parquet(folder)
    joined = rows.drop("first_text", "last_text").join(F.broadcast(_stitch(rows)), ["part", "run"], "left")
    edge = F.col("chain_size").isNotNull()
    return joined.select(
        "id",
        F.when(edge, F.col("chain_keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("chain_size", "group_size").alias("group_size"),
        (F.col("kept") & ~F.coalesce("continues", F.lit(False))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns; null and repeated rows as in ``find_exact_duplicates``."""
    found = find_exact_duplicates(documents, id_col, text_col).where("kept")
    # Longer than every name in the table, so that it replaces no column.
    key = max(("__key", *(f"{c}_" for c in documents.columns)), key=len)
    stay = found.select(row_key(F.col("id"), F.col("text_sha256")).alias(key))
    keyed = documents.withColumn(key, row_key(F.col(id_col), F.sha2(normalised(F.col(text_col)), 256)))
    return keyed.join(stay, key, "left_semi").dropDuplicates([key]).drop(key)

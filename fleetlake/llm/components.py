"""Connected components of a graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of all links from which a node's minimum is broadcast. A link has two ends, so at most 2,000 nodes reach it.
HOT_SHARE = 1 / 1000


def join_minima(rows: DataFrame, key: str, value: str, links: int) -> DataFrame:
    """Add to each row the smallest ``value`` among those of its ``key``, as ``low``.

    Keys that hold a large part of ``links`` would put all their rows into one
    task. There are few of them by definition, so their minima are broadcast and
    their rows stay where they are.
    """
    low = rows.groupBy(key).agg(F.min(value).alias("low"), F.count("*").alias("n"))
    hot = F.col("n") >= max(2, HOT_SHARE * links)
    known = rows.join(F.broadcast(low.where(hot).drop("n")), key, "left")
    rest = known.where("low is null").drop("low").join(low.where(~hot).drop("n"), key)
    return known.where("low is not null").unionByName(rest)


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Map each linked node to the smallest node it can reach: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``. Each round points neighbours at the
    smallest node nearby, first the larger ones of every node, then the smaller
    ones, until nothing moves. The number of rounds grows with the logarithm of
    the largest component. Minima are taken before each shuffle, and the rows of a
    node with very many links are never gathered. Rounds are stored under ``folder``.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).where("child > parent")
    state, turn = None, 0
    while True:
        edges.distinct().write.parquet(f"{folder}/round-{turn}")
        edges = spark.read.parquet(f"{folder}/round-{turn}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first()
        if now == state:
            return edges.select(F.col("child").alias("node"), F.col("parent").alias("component"))
        state, turn = now, turn + 1
        both = edges.select(F.col("child").alias("node"), F.col("parent").alias("other")).union(edges.select("parent", "child"))
        large = join_minima(both, "node", "other", now[0]).where("other > node")
        large = large.select(F.col("other").alias("child"), F.least("node", "low").alias("parent"))
        large.write.parquet(f"{folder}/large-{turn}")
        edges = join_minima(spark.read.parquet(f"{folder}/large-{turn}"), "child", "parent", now[0]).select(
            F.when(F.col("parent") == F.col("low"), F.col("child")).otherwise(F.col("parent")).alias("child"), F.col("low").alias("parent")
        )

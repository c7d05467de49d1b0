"""A training mix that takes from each source what its weight asks for.

Each source's documents are dealt into blocks by a hash, and its target says
how many of these are drawn, some of them several times. Which output shard
draws how many blocks of which source is settled by a splitting tree: the
root holds the exact number of draws of every source, and each node hands half
of its draws to either child, as many of each source as a blind draw would give
(a multivariate hypergeometric draw). The leaves' shares of a source are
disjoint runs of its blocks in permuted order. Within a shard, documents are
ordered by a hash.

All of it is DataFrame expressions. Random numbers are hashes, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import run_folder

#: Blocks of each source. Small tables of blocks stay small, however many documents there are.
BLOCKS = 1024
#: Levels of the splitting tree; each doubles the number of output shards.
LEVELS = 6


def n_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _uniform(*seeds: Column) -> Column:
    """A number from 0 up to 1 that depends on ``seeds`` only."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / F.lit(float(1 << 53))


def hypergeometric(marked: Column, total: Column, draws: Column, u: Column) -> Column:
    """How many of ``draws`` blind draws from ``total`` things hit one of the ``marked`` ones.

    Inverts the distribution function at ``u``. Values are tried from the most
    likely one outwards; beyond 12 standard deviations a double holds no chance.
    """
    m, t, n = (c.cast("double") for c in (marked, total, draws))
    given = F.struct(
        m.alias("m"), t.alias("t"), n.alias("n"), F.greatest(F.lit(0.0), n + m - t).alias("least"), F.least(n, m).alias("most"),
        F.ceil(12 + 12 * F.sqrt(n * m * F.greatest(t - m, F.lit(0.0)) * (t - n)) / F.greatest(t, F.lit(1.0)) / F.sqrt(F.greatest(t - 1, F.lit(1.0)))).alias("reach"),
        F.floor((n + 1) * (m + 1) / (t + 2)).cast("double").alias("mode"),
    )

    def values(g: Column) -> Column:
        """(value, chance relative to the previous one, whether that is the mode) of all values but the mode."""
        mode = F.least(F.greatest(g["mode"], g["least"]), g["most"])
        upward = F.sequence(F.lit(1), F.least(g["reach"], g["most"] - mode).cast("long"), F.lit(1))
        downward = F.sequence(F.lit(1), F.least(g["reach"], mode - g["least"]).cast("long"), F.lit(1))
        none = F.array().cast("array<bigint>")
        up = lambda k: (g["m"] - k + 1) * (g["n"] - k + 1) / (k * (g["t"] - g["m"] - g["n"] + k))
        step = lambda k, ratio, i: F.struct(k.alias("value"), ratio.alias("ratio"), (i == 1).alias("first"))
        return F.concat(
            F.transform(F.when(mode < g["most"], upward).otherwise(none), lambda i: step(mode + i, up(mode + i), i)),
            F.transform(F.when(mode > g["least"], downward).otherwise(none), lambda i: step(mode - i, 1 / up(mode - i + 1), i)),
        )

    def choose(g: Column, steps: Column) -> Column:
        chance = lambda at, s: F.when(s["first"], s["ratio"]).otherwise(at["chance"] * s["ratio"])
        whole = F.aggregate(
            steps, F.struct(F.lit(1.0).alias("chance"), F.lit(1.0).alias("sum")),
            lambda at, s: _let(chance(at, s), lambda c: F.struct(c.alias("chance"), (at["sum"] + c).alias("sum"))), lambda at: at["sum"],
        )
        mode = F.least(F.greatest(g["mode"], g["least"]), g["most"])
        # The mode takes the first part of the range of u, then each value its own part.
        return F.aggregate(
            steps, F.struct(F.lit(1.0).alias("chance"), (u * whole - 1).alias("rest"), mode.alias("value")),
            lambda at, s: F.when(at["rest"] < 0, at).otherwise(
                _let(chance(at, s), lambda c: F.struct(c.alias("chance"), (at["rest"] - c).alias("rest"), s["value"].alias("value")))
            ),
            lambda at: at["value"].cast("long"),
        )

    return _let(given, lambda g: _let(values(g), lambda steps: choose(g, steps)))


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal one row's array ``quotas`` of draws by source out to ``2 ** levels`` shards.

    Returns a row per ``shard`` with its part of ``quotas`` and a copy of the other columns.
    """
    total = lambda q: F.aggregate(q, F.lit(0).cast("long"), lambda a, b: a + b)
    others = [c for c in quotas.columns if c != "quotas"]
    nodes = quotas.select(*others, F.lit(1).cast("long").alias("node"), "quotas")

    def left(node: Column, q: Column) -> Column:
        """The left child's draws of each source: one source after the other takes its part of what is left to draw."""
        start = F.struct(total(q).alias("total"), F.floor((total(q) + node % 2) / 2).alias("draws"), F.array().cast("array<bigint>").alias("taken"))
        return F.aggregate(
            q, start,
            lambda at, marked: _let(
                hypergeometric(marked, at["total"], at["draws"], _uniform(F.lit(seed), node, F.size(at["taken"]))),
                lambda x: F.struct((at["total"] - marked).alias("total"), (at["draws"] - x).alias("draws"), F.array_append(at["taken"], x).alias("taken")),
            ),
            lambda at: at["taken"],
        )

    children = _let(
        left(F.col("node"), F.col("quotas")),
        lambda taken: F.array(
            F.struct((2 * F.col("node")).alias("node"), taken.alias("quotas")),
            F.struct((2 * F.col("node") + 1).alias("node"), F.zip_with("quotas", taken, lambda a, b: a - b).alias("quotas")),
        ),
    )
    for _ in range(levels):
        nodes = nodes.select(*others, F.inline(children))
    return nodes.select(*others, (F.col("node") - 2**levels).cast("int").alias("shard"), "quotas")


def source_targets(sources: DataFrame, most: float) -> DataFrame:
    """``sources`` (``size``, ``weight``) with the words that each should give, as ``target``.

    All sizes together are shared out by weight. No source gives more than
    ``most`` times its size; the others share the rest by weight.
    """
    limit, level = most * F.col("size"), 0.0
    while True:
        full = limit <= level * F.col("weight")
        words, given, weight = sources.agg(F.sum("size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        found = (words - (given or 0)) / weight if weight else level
        if found <= level:
            return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))
        level = found


def mix_sources(
    documents: DataFrame, weights: DataFrame, most: int = 3, levels: int = LEVELS, seed: int = 0,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """Where each document stands in a mix of as many words as the documents have, shared by source weight.

    ``weights`` has columns ``source`` and ``weight``, one row a source; one
    without a weight gives nothing. Null is a source like any other.

    Returns per row of ``documents``: ``id``, ``source``, ``size`` (words; 0 for
    null), ``source_size``, ``target`` (words that the source should give) and
    ``places``, an array of ``shard`` and ``words``, one entry for each time that
    the mix takes the document. A source gives its target exactly, rounded down:
    its last document is cut after ``words`` words. No document is taken more
    than ``most`` times. Rows that share an identifier lie in one block. Other
    columns are not read. An empty table gives no rows.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "mix")
    # Unlike a source, its key is never null, so it can be joined on.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key")
    sized = documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"))
    sized.select("*", key, F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(BLOCKS)).alias("block")).write.parquet(f"{folder}/sized")
    sized = spark.read.parquet(f"{folder}/sized")
    sized.groupBy("key", "block").agg(F.sum("size").alias("words")).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    sources = blocks.groupBy("key").agg(F.sum("words").alias("size")).join(weights.select(key, "weight"), "key", "left").fillna(0.0, ["weight"])
    source_targets(sources, most).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")

    # Whole passes over a source, then a last one that ends within a block.
    due = F.floor("target").cast("long")
    passes = sources.where("size > 0").select("key", "size", F.explode(F.sequence(F.lit(0), F.lit(most))).alias("pass"), due.alias("due"))
    passes = passes.select("key", "pass", F.least(F.col("size"), F.col("due") - F.col("pass") * F.col("size")).alias("wanted")).where("wanted > 0")
    permuted = Window.partitionBy("key", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "block")
    draws = passes.join(blocks.where("words > 0"), "key").withColumn("left", F.col("wanted") - F.sum("words").over(permuted) + F.col("words"))
    draws = draws.where("left > 0").withColumn("draw", F.row_number().over(Window.partitionBy("key").orderBy("pass", F.desc("left"))))
    draws.select("key", "block", "pass", "draw", F.when(F.col("left") < F.col("words"), F.col("left")).alias("cut")).write.parquet(f"{folder}/draws")
    draws = spark.read.parquet(f"{folder}/draws")

    quotas = draws.groupBy("key").agg(F.count("*").alias("n")).agg(F.array_sort(F.collect_list(F.struct("key", "n"))).alias("sources"))
    shards = split_quotas(quotas.select("sources.key", F.col("sources.n").alias("quotas")), levels, seed)
    shares = shards.select("shard", F.inline(F.arrays_zip("key", "quotas"))).withColumn(
        "end", F.sum("quotas").over(Window.partitionBy("key").orderBy("shard"))
    ).where("quotas > 0")
    dealt = shares.select("key", "shard", F.explode(F.sequence(F.col("end") - F.col("quotas") + 1, "end")).alias("draw"))
    places = draws.join(dealt, ["key", "draw"]).groupBy("key", "block").agg(F.array_sort(F.collect_list(F.struct("pass", "shard", "cut"))).alias("draws"), F.max("cut").alias("cut"))

    rows = sized.join(sources.select("key", F.col("size").alias("source_size"), "target"), "key").join(places, ["key", "block"], "left")
    inside = Window.partitionBy("key", "block").orderBy(F.xxhash64(F.lit(seed), "id"), "id", "size")
    before = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.where("cut is null").withColumn("before", F.lit(0).cast("long")).union(rows.where("cut is not null").withColumn("before", F.coalesce(before, F.lit(0))))
    words = lambda d: F.coalesce(F.least(F.col("size"), d["cut"] - F.col("before")), F.col("size"))
    taken = F.filter(F.transform("draws", lambda d: F.struct(d["shard"].alias("shard"), words(d).alias("words"))), lambda p: p["words"] > 0)
    none = F.array().cast("array<struct<shard: int, words: bigint>>")
    return rows.select("id", "source", "size", "source_size", "target", F.coalesce(taken, none).alias("places"))


def training_order(mix: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as a stream: one row each time that a document is taken, by ``shard`` and in random order within it."""
    taken = mix.select("id", F.posexplode("places").alias("turn", "place")).select("id", "turn", "place.*")
    return taken.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "id", "turn"), "id", "turn")

"""Hard negatives for contrastive training: rows of other classes that an anchor scores nearly as high as its positives.

Scores are exact integer inner products. Anchors meet candidates in tiles, each
of which one task multiplies by Strassen's scheme: seven products of quarter
tiles instead of eight, again and again, over tiles padded with zeros. A tile
leaves a small heap for each anchor, and heaps of several tiles merge.

Positives come first, from tiles within one class. Each positive then opens a
window of scores, and tiles over all classes fill one heap for each window.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import run_folder

#: Rows on each side of a tile at most. Smaller tables get smaller tiles, so that all cores have some.
TILE_ROWS = 65_536
LEAST_TILE_ROWS = 2048
#: Rows of a tile that are multiplied at once, on either side.
STRIP = 2048
#: Tiles with a side of this many numbers or fewer are multiplied directly.
LEAF = 32
#: Integers below this size are exact as doubles.
EXACT = 1 << 53


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A direct product of integers; by doubles, which are much faster, where no sum can lose a digit."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two 64-bit integer matrices by Strassen's recursion."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _product(a, b)
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    out = np.empty((2 * m, 2 * n), np.int64)
    c11, c12, c21, c22 = out[:m, :n], out[:m, n:], out[m:, :n], out[m:, n:]
    p = multiply(a11 + a22, b11 + b22)
    c11[:], c22[:] = p, p
    p = multiply(a21 + a22, b11)
    c21[:] = p
    c22 -= p
    p = multiply(a11, b12 - b22)
    c12[:] = p
    c22 += p
    p = multiply(a22, b21 - b11)
    c11 += p
    c21 += p
    p = multiply(a11 + a12, b22)
    c11 -= p
    c12 += p
    c22 += multiply(a21 - a11, b11 + b12)
    c11 += multiply(a12 - a22, b21 + b22)
    return out[:rows, :columns]


class Heaps:
    """The best ``size`` candidates of each of ``n`` groups: highest score first, ties by identifier."""

    def __init__(self, n: int, size: int):
        self.size = size
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        #: Score that a candidate of a full group must reach.
        self.least = np.full(n, np.iinfo(np.int64).min)

    def push(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Add the allowed candidates: one row of ``scores`` a group, one column for each of ``ids``."""
        allowed = allowed & (scores >= self.least[:, None])
        if scores.shape[1] > self.size:
            masked = np.where(allowed, scores, np.iinfo(np.int64).min)
            self.least = np.maximum(self.least, np.partition(masked, -self.size, axis=1)[:, -self.size])
            allowed &= scores >= self.least[:, None]
        group, column = np.nonzero(allowed)
        if not len(group):
            return
        group, score, ids = np.append(self.group, group), np.append(self.score, scores[group, column]), np.append(self.id, ids[column])
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        last = place == self.size - 1
        self.least[group[last]] = score[last]
        kept = place < self.size
        self.group, self.score, self.id = group[kept], score[kept], ids[kept]


def _matrix(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Scaled and floored vectors as rows of integers; shorter ones end with zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    return out


def _tile(anchors: pa.Table, candidates: pa.Table, scale: int, positives: int, negatives: int, lowest: int, highest: int) -> pa.Table:
    """The best candidates of one tile: positives for anchors that have none yet, else negatives for each positive."""
    mining = "positive_scores" in anchors.column_names
    if not anchors.num_rows or not candidates.num_rows:
        return pa.table({c: pa.array([], pa.int64()) for c in ("anchor", "window", "score", "id")})
    width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (anchors, candidates))
    parts = []
    for a in range(0, anchors.num_rows, STRIP):
        strip = anchors.slice(a, STRIP)
        left, ids, labels = _matrix(strip["vector"], width, scale), strip["id"].to_numpy(), strip["label"].to_numpy()
        windows = [None]
        if mining:
            known = strip["positive_scores"].to_pylist()
            # An anchor with fewer positives has empty windows at the end.
            known = np.array([[*k, *[-1] * (positives - len(k))] for k in known], np.int64)
            windows = [(-(-lowest * k // 100)[:, None], (highest * k // 100)[:, None]) for k in known.T]
        heaps = [Heaps(len(ids), negatives if mining else positives) for _ in windows]
        for b in range(0, candidates.num_rows, STRIP):
            part = candidates.slice(b, STRIP)
            scores = multiply(left, np.ascontiguousarray(_matrix(part["vector"], width, scale).T))
            other_ids, same = part["id"].to_numpy(), labels[:, None] == part["label"].to_numpy()
            for window, heap in zip(windows, heaps, strict=True):
                allowed = ~same & (scores >= window[0]) & (scores <= window[1]) if window else same & (ids[:, None] != other_ids)
                heap.push(scores, allowed, other_ids)
        parts += [pa.table({"anchor": ids[h.group], "window": np.full(len(h.group), w), "score": h.score, "id": h.id}) for w, h in enumerate(heaps)]
    return pa.concat_tables(parts)


def _best(anchors: DataFrame, candidates: DataFrame, by: list[str], size: int, **limits: int) -> DataFrame:
    """Let all anchors meet all candidates that agree in ``by``, in tiles, and merge the tiles' heaps."""
    rows = candidates.count()
    side = min(max(rows // (4 * candidates.sparkSession.sparkContext.defaultParallelism), LEAST_TILE_ROWS), TILE_ROWS)
    if by:
        cuts = lambda table, name: table.groupBy(*by).agg(F.ceil(F.count("*") / side).cast("int").alias(name))
        grid = cuts(anchors, "down").join(cuts(candidates, "across"), by)
        anchors, candidates = anchors.join(grid, by), candidates.join(grid, by)
    else:
        grid = {"down": F.lit(anchors.count() // side + 1), "across": F.lit(rows // side + 1)}
        anchors, candidates = anchors.withColumns(grid), candidates.withColumns(grid)
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    anchors = anchors.withColumn("i", part("down")).withColumn("j", every("across")).drop("down", "across")
    candidates = candidates.withColumn("j", part("across")).withColumn("i", every("down")).drop("down", "across")
    tiles = anchors.groupBy(*by, "i", "j").cogroup(candidates.groupBy(*by, "i", "j")).applyInArrow(
        partial(_tile, **limits), "anchor long, window long, score long, id long"
    )
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return tiles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within a window of scores.

    Components are multiplied by ``scale`` and rounded down; a score is the
    integer inner product with the anchor. Positives are the highest-scoring other
    rows of the anchor's label. Negatives have another label and ``lowest`` to
    ``highest`` percent of the positive's score. Ties go to the smaller identifier.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null identifier, label
    or vector, or with a null or non-finite component, take no part. Shorter
    vectors end with zeros. Of rows that share an identifier, the first by label
    and vector counts. Identifiers and labels are integers, and scores must fit
    64 bits. Other columns are not read. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = rows.where("id is not null and label is not null").groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
    folder = run_folder(spark, "hard-negatives")
    rows.select("id", "row.*").write.parquet(f"{folder}/rows")
    # Read twice, as Spark can't tell the two sides of a tile apart otherwise.
    anchors, candidates = (spark.read.parquet(f"{folder}/rows") for _ in range(2))
    anchors, candidates = anchors.where("is_anchor").drop("is_anchor"), candidates.drop("is_anchor")
    limits = {"scale": scale, "positives": positives, "negatives": negatives, "lowest": lowest, "highest": highest}
    _best(anchors, candidates, ["label"], positives, **limits).write.parquet(f"{folder}/positives")
    best = spark.read.parquet(f"{folder}/positives").groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    windows = best.select("id", F.col("positives.score").alias("positive_scores"))
    found = _best(anchors.join(windows, "id"), candidates, [], negatives, **limits)
    positive = F.col("positives")[F.col("window").cast("int")]
    return found.withColumnsRenamed({"id": "negative_id", "score": "negative_score", "anchor": "id"}).join(best, "id").select(
        F.col("id").alias("anchor_id"), positive["id"].alias("positive_id"), "rank", "negative_id", positive["score"].alias("positive_score"), "negative_score"
    )

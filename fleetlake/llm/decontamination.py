"""Benchmark decontamination over a distributed positional inverted index.

The benchmark's words are counted over the corpus first, and the rarest words
of every window are chosen. The index stores, per chosen word and document, all
positions. Lists are intersected after subtracting each word's place in its
benchmark item, so that words of one passage meet at the same start. What meets
is read again in the text: a window of consecutive item words is a phrase
match, most words of an item close together a proximity match.

The benchmark is handled in blocks, so that any number of items can be given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.config import run_folder
from fleetlake.llm.joins import small_side
from fleetlake.llm.text_arrays import ALPHANUMERIC, limit_batches, word_hashes

#: Consecutive item words that make a match; shorter items match as a whole.
WINDOW = 13
#: Rarest words of each window that are looked up in the index.
ANCHORS = 2
#: Share of an item's words that a proximity match holds within the item's length.
NEAR_SHARE = 0.8
#: Benchmark words handled at once; more items take more passes.
BLOCK_WORDS = 1_000_000


@dataclass
class Items:
    """One block of benchmark items: their words one after another, and where each item starts."""

    ids: list
    words: np.ndarray
    at: np.ndarray

    def anchors(self, counts: dict[int, int]) -> list[tuple[int, int, int, int, int, bool]]:
        """(word, item, place, words that must meet, item's length, whether the word serves near matches).

        The rarest words of every window find phrases. For near matches, so many
        of the item's rarest words are looked up that two must meet in a passage
        that lacks no more words than allowed. Words that the corpus lacks are left out.
        """
        rarity = np.array([counts.get(w, 0) for w in self.words.astype(np.int64).tolist()], np.int64)
        chosen = []
        for item, (a, b) in enumerate(zip(self.at[:-1], self.at[1:], strict=True)):
            if a == b:
                continue
            windows = np.lib.stride_tricks.sliding_window_view(rarity[a:b], min(WINDOW, b - a))
            rarest = np.argsort(windows, axis=1, kind="stable")[:, :ANCHORS] + np.arange(len(windows))[:, None]
            needed, own = min(ANCHORS, b - a), self.words[a:b]
            by_rarity = own[np.argsort(rarity[a:b], kind="stable")]
            distinct = by_rarity[np.sort(np.unique(by_rarity, return_index=True)[1])]
            near = np.isin(own, distinct[: int((1 - NEAR_SHARE) * (b - a) + 1e-6) + 2])
            places = np.union1d(np.unique(rarest), np.flatnonzero(near))
            chosen += [(int(own[p].astype(np.int64)), item, int(p), int(needed), int(b - a), bool(near[p])) for p in places if rarity[a + p]]
        return chosen


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    ids, texts, size = [], [], 0
    for row in items.select(id_col, text_col).toLocalIterator():
        ids.append(None if row[0] is None else str(row[0]))
        texts.append(row[1])
        size += len(row[1] or "") // 4
        if size >= BLOCK_WORDS:
            yield Items(ids, *word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC))
            ids, texts, size = [], [], 0
    if ids:
        yield Items(ids, *word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC))


def _places(words: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that are in the sorted array ``among``, and which they are."""
    if not len(among):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    which = np.minimum(np.searchsorted(among, words), len(among) - 1)
    at = np.flatnonzero(among[which] == words)
    return at, which[at]


def _count(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(terms), np.int64)
    for batch in batches:
        words, _ = word_hashes(batch.column("text"), ALPHANUMERIC)
        total += np.bincount(_places(words, terms)[1], minlength=len(terms))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(terms[seen].astype(np.int64)), pa.array(total[seen])], ["term", "n"])


def _index(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Position lists per term and document, and per document a row without term that holds its length."""
    for batch in batches:
        words, at = word_hashes(batch.column("text"), ALPHANUMERIC)
        place, term = _places(words, terms)
        row = np.searchsorted(at, place, "right") - 1
        order = np.lexsort((place, term, row))
        place, term, row = place[order], term[order], row[order]
        new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (row[1:] != row[:-1]))) if len(row) else np.zeros(0, np.int64)
        n = batch.num_rows
        positions = np.concatenate([place - at[row], np.diff(at)]).astype(np.int32)
        bounds = np.concatenate([new, len(place) + np.arange(n + 1)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.array(terms[term[new]].astype(np.int64)), pa.nulls(n, pa.int64())]),
                batch.column("id").take(pa.array(np.concatenate([row[new], np.arange(n)]))),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(positions)),
            ],
            ["term", "id", "positions"],
        )


def _near(text: np.ndarray, own: np.ndarray) -> bool:
    """Whether some window as long as the item ``own`` holds most of its words."""
    words, times = np.unique(own, return_counts=True)
    at, which = _places(text, words)
    order = np.lexsort((at, which))
    at, which = at[order], which[order]
    before = np.append(-1, at[:-1])
    before[np.append(True, which[1:] != which[:-1])] = -1
    # A word counts in all windows that start after its last occurrence and reach this one.
    held = np.zeros(len(text) + 1, np.int64)
    np.add.at(held, np.maximum(at - len(own), before) + 1, times[which])
    np.add.at(held, at + 1, -times[which])
    return bool(np.cumsum(held).max() >= NEAR_SHARE * len(own))


def _read_matches(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """Compare item words with the text at each start where index lists met."""
    for batch in batches:
        words, at = word_hashes(batch.column("text"), ALPHANUMERIC)
        hits, phrases, near = [], [], []
        for r, (starts, ranges) in enumerate(zip(batch.column("starts").to_pylist(), batch.column("ranges").to_pylist(), strict=True)):
            text, hit, exact, close = words[at[r] : at[r + 1]], np.zeros(at[r + 1] - at[r], bool), set(), set()
            for item, start in {(x["item"], x["start"]) for x in starts or []}:
                own = items.words[items.at[item] : items.at[item + 1]]
                a, b = max(0, start), min(len(text), start + len(own))
                equal = np.concatenate([[False], text[a:b] == own[a - start : b - start], [False]])
                edge = np.flatnonzero(equal[1:] != equal[:-1])
                for x, y in zip(edge[::2], edge[1::2], strict=True):
                    if y - x >= min(WINDOW, len(own)):
                        hit[a + x : a + y] = True
                        exact.add(item)
            for item, number in {(x["item"], x["range"]) for x in ranges or []}:
                own = items.words[items.at[item] : items.at[item + 1]]
                a, b = (number - 2) * 2 * len(own), (number + 2) * 2 * len(own)
                if item not in exact and item not in close and _near(text[max(0, a) : max(0, b)], own):
                    close.add(item)
            hits.append(np.flatnonzero(hit))
            phrases.append([items.ids[i] for i in sorted(exact)])
            near.append([items.ids[i] for i in sorted(close - exact)])
        names = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(hits, pa.list_(pa.int32())), pa.array(phrases, names), pa.array(near, names)],
            ["id", "hit_words", "phrase_items", "near_items"],
        )


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Per row: ``id``, ``n_words``, ``n_hit``, ``phrase_items`` and ``near_items`` (item identifiers as text).

    ``n_hit`` counts the words inside phrase matches. Words are runs of ASCII
    letters, digits and characters beyond ASCII, compared with A-Z lower-cased.
    Null texts and items have no words and match nothing. Rows that repeat an
    identifier, null included, get the matches of all of them.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    folder = run_folder(spark, "decontamination")
    store = lambda rows, name: rows.write.parquet(f"{folder}/{name}") or spark.read.parquet(f"{folder}/{name}")
    kind = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def index(terms: np.ndarray, name: str) -> DataFrame:
        return store(texts.mapInArrow(partial(_index, terms=terms), f"term long, id {kind}, positions array<int>"), name)

    found, postings = [], None
    for n, items in enumerate(_blocks(benchmark, item_id_col, item_text_col)):
        count = partial(_count, terms=np.unique(items.words))
        seen = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
        anchors = items.anchors(dict(map(tuple, seen)))
        postings = index(np.unique(np.array([a[0] for a in anchors], np.int64).astype(np.uint64)), f"index-{n}")
        plan = spark.createDataFrame(anchors, "term long, item int, place int, needed int, size int, near boolean")
        met = (
            postings.join(F.broadcast(plan), "term")
            .select("id", "item", "needed", "place", "size", "near", "term", F.explode("positions").alias("position"))
            .withColumn("start", F.col("position") - F.col("place"))
        )
        exact = met.groupBy("id", "item", "start", "needed").agg(F.count("*").alias("n")).where("n >= needed")
        # Starts that inserted words have moved apart still share one of two overlapping ranges.
        number = F.floor(F.col("start") / (2 * F.col("size"))).cast("int")
        ranges = met.where("near").select("id", "item", "needed", "term", F.explode(F.array(number, number + 1)).alias("range")).groupBy("id", "item", "range", "needed")
        ranges = ranges.agg(F.min("term").alias("a"), F.max("term").alias("b")).where("a < b or needed = 1")
        places = exact.select("id", F.struct("item", "start").alias("start"), F.lit(None).cast("struct<item: int, range: int>").alias("range")).union(
            ranges.select("id", F.lit(None).cast("struct<item: int, start: int>"), F.struct("item", "range"))
        )
        own = store(places.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("range").alias("ranges")), f"places-{n}")
        own = own.withColumnRenamed("id", "met_id")
        read = texts.join(small_side(own), F.col("id").eqNullSafe(F.col("met_id"))).select("id", "text", "starts", "ranges")
        found.append(
            read.mapInArrow(
                partial(_read_matches, items=items),
                f"id {kind}, hit_words array<int>, phrase_items array<string>, near_items array<string>",
            )
        )
    if postings is None:
        postings = index(np.zeros(0, np.uint64), "index")
    lengths = postings.where("term is null").select("id", F.col("positions")[0].cast("long").alias("n_words"))
    if not found:
        none = F.array().cast("array<string>")
        return lengths.select("id", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("phrase_items"), none.alias("near_items"))
    together = lambda name: F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
    matches = reduce(DataFrame.union, found).groupBy("id").agg(*map(together, ("hit_words", "phrase_items", "near_items")))
    matches = small_side(store(matches, "matches").withColumnRenamed("id", "met_id"))
    return lengths.join(matches, F.col("id").eqNullSafe(F.col("met_id")), "left").select(
        "id",
        "n_words",
        F.coalesce(F.size("hit_words"), F.lit(0)).cast("long").alias("n_hit"),
        *(F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in ("phrase_items", "near_items")),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, percent: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents of which phrase matches cover less than ``percent`` of the words."""
    found = find_benchmark_passages(documents, benchmark, id_col, text_col)
    drop = found.where(contaminated(percent)).select(F.col("id").alias("drop_id")).distinct()
    return documents.join(drop, documents[id_col].eqNullSafe(drop["drop_id"]), "left_anti")


def contaminated(percent: int = 5) -> Column:
    """Whether phrase matches cover at least ``percent`` of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))

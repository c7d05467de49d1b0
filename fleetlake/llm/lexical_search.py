"""Ranked search for words, by sequential reads of impact-sorted lists.

The index holds, per document, its length and how often each searched word
occurs. Every task sorts the postings of its documents by word and impact (what
the word adds to a score) and reads all lists of a query from the top, never
looking a document up. A document's score lies between the sum of its impacts
read so far and that sum plus the last impact read from every other list.
Reading goes on until all documents that can still be among the best have a
final score, so that membership, order and ties are exact. The best of all
tasks are merged.

Queries are handled in blocks, so that any number of them can be given.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fleetlake.config import run_folder
from fleetlake.llm.text_arrays import ALPHANUMERIC, limit_batches, word_hashes

#: Characters of query text handled at once; more take more passes over the documents.
BLOCK_CHARS = 4_000_000
#: Postings that a task sorts and searches at once.
SHARD_POSTINGS = 2_000_000
#: Entries read from each list at first; every further read is four times as deep.
FIRST_READ = 256


@dataclass
class Queries:
    """One block of queries: which of the sorted distinct ``terms`` each one holds, and how often."""

    ids: pa.Array
    terms: np.ndarray
    held: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list, texts: list[str | None], id_type: pa.DataType) -> Queries:
        words, at = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC)
        terms, which = np.unique(words, return_inverse=True)
        held = [np.unique(which[a:b], return_counts=True) for a, b in zip(at[:-1], at[1:], strict=True)]
        return cls(pa.array(ids, id_type), terms, held)


def _blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries in blocks; an empty table gives one empty block."""
    id_type = to_arrow_type(queries.schema["id"].dataType)
    ids, texts, size, whole = [], [], 0, True
    for row in queries.toLocalIterator():
        ids.append(row["id"])
        texts.append(row["text"])
        size += len(row["text"] or "")
        if size >= BLOCK_CHARS:
            yield Queries.of(ids, texts, id_type)
            ids, texts, size, whole = [], [], 0, False
    if ids or whole:
        yield Queries.of(ids, texts, id_type)


def _index(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document its number of words, and the numbers and counts of the ``terms`` it holds."""
    for batch in batches:
        words, at = word_hashes(batch.column("text"), ALPHANUMERIC)
        which = np.minimum(np.searchsorted(terms, words), max(0, len(terms) - 1))
        place = np.flatnonzero(terms[which] == words) if len(terms) else np.zeros(0, np.int64)
        row = np.searchsorted(at, place, "right") - 1
        posting, count = np.unique(row * max(1, len(terms)) + which[place], return_counts=True)
        row, term = np.divmod(posting, max(1, len(terms)))
        bounds = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), pa.array(np.diff(at)),
                pa.ListArray.from_arrays(bounds, pa.array(term.astype(np.int32))), pa.ListArray.from_arrays(bounds, pa.array(count.astype(np.int64))),
            ],
            ["id", "n_words", "terms", "counts"],
        )


@dataclass
class Scoring:
    """Weight of each term, and the number of documents and words of the collection."""

    weights: np.ndarray
    documents: int
    words: int

    def impacts(self, term: np.ndarray, count: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of ``n_words`` words that holds it ``count`` times."""
        length = 75 + 25 * n_words * self.documents // max(1, self.words)
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that are among the ``top`` best, all ties included, and their scores.

    ``lists`` holds documents (below ``size``) and impacts, highest first.
    Scores below ``floor`` don't matter, nor do those of 0.
    """
    lower = np.zeros(size, np.int64)
    read, depth = 0, FIRST_READ
    while True:
        seen_bounds, bound = np.zeros(size, np.int64), 0
        for documents, impacts in lists:
            lower[documents[read:depth]] += impacts[read:depth]
            if depth < len(documents):
                # What a document not yet read from this list can gain there at most.
                bound += impacts[depth - 1]
                seen_bounds[documents[:depth]] += impacts[depth - 1]
        upper = lower + (bound - seen_bounds)
        least = max(floor, 1, int(np.partition(lower, -top)[-top]) if size >= top else 0)
        open_ = np.flatnonzero(upper >= least)
        if (upper[open_] == lower[open_]).all():
            return open_, lower[open_]
        read, depth = depth, 4 * depth


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, scoring: Scoring, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for each query: ``query``, ``item``, ``id`` and ``score``."""
    scores_so_far = [np.zeros(top, np.int64) for _ in queries.held]

    def search(shard: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(shard).sort_by("id").combine_chunks()
        terms, counts = table["terms"].combine_chunks(), table["counts"].combine_chunks()
        document = np.repeat(np.arange(table.num_rows), np.diff(terms.offsets.to_numpy()))
        term = terms.flatten().to_numpy()
        impact = scoring.impacts(term, counts.flatten().to_numpy(), table["n_words"].to_numpy()[document])
        order = np.lexsort((-impact, term))
        document, term, impact = document[order], term[order], impact[order]
        starts = np.searchsorted(term, np.arange(len(queries.terms) + 1))
        for query, (held, times) in enumerate(queries.held):
            lists = [(document[a:b], t * impact[a:b]) for a, b, t in zip(starts[held], starts[held + 1], times, strict=True) if a < b and impact[a]]
            if not lists:
                continue
            found, score = best_documents(lists, table.num_rows, top, int(scores_so_far[query][0]))
            # Documents are numbered by identifier, so a stable sort settles ties.
            best = np.argsort(-score, kind="stable")[:top]
            found, score = found[best], score[best]
            scores_so_far[query] = np.sort(np.concatenate([scores_so_far[query], score]))[-top:]
            if len(found):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(found), query, np.int32)), pa.array([queries.ids[query].as_py()] * len(found), queries.ids.type),
                        table["id"].combine_chunks().take(pa.array(found)), pa.array(score),
                    ],
                    ["query", "item", "id", "score"],
                )

    shard, postings = [], 0
    for batch in batches:
        shard.append(batch)
        postings += len(batch.column("terms").flatten()) + batch.num_rows
        if postings >= SHARD_POSTINGS:
            yield from search(shard)
            shard, postings = [], 0
    if shard:
        yield from search(shard)


def _search_block(documents: DataFrame, queries: Queries, item_type: str, top: int) -> DataFrame:
    spark = documents.sparkSession
    id_type = documents.schema["id"].dataType.simpleString()
    folder = run_folder(spark, "lexical-index")
    documents.mapInArrow(
        partial(_index, terms=queries.terms), f"id {id_type}, n_words long, terms array<int>, counts array<long>"
    ).where("n_words > 0").write.parquet(folder)
    index = spark.read.parquet(folder)
    n, words = index.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holders = np.zeros(len(queries.terms), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(h) + 1))) for h in holders], np.int64)
    best = index.mapInArrow(
        partial(_search, queries=queries, scoring=Scoring(weights, n, words), top=top), f"query int, item {item_type}, id {id_type}, score long"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item", "rank", "id", "score")


def search(
    documents: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """The ``top`` best documents of every query row: ``item``, ``rank`` (from 1), ``id`` and ``score``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
    lower-cased. A word counts more if few documents hold it, and more in short
    documents; repeats in the query add up. Equal scores are ordered by
    identifier, null last. A query without words, or whose words no document
    holds, has no rows; null texts have no words. Repeated rows on either side
    are searched and found one by one. Other columns are not read.
    """
    limit_batches(documents.sparkSession)
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text"))
    item_type = asked.schema["id"].dataType.simpleString()
    return reduce(DataFrame.union, [_search_block(docs, block, item_type, top) for block in _blocks(asked)])

"""Toxicity by a classifier chain over words.

The chain predicts one category after another. Each link is a linear model over
the presence of words plus the log-odds that the earlier links gave. Those are
out-of-fold predictions while training, so that a later link learns how far the
earlier ones can be trusted on unseen text.

Only a bounded sample of labelled rows reaches the driver for fitting; the
corpus is scored in Arrow batches where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text_arrays import ALPHANUMERIC, limit_batches, word_hashes

#: Labelled rows used for fitting, picked by a hash of their identifier.
MAX_TRAINING_ROWS = 20_000
#: Words of each link: those most unevenly spread between its two classes.
MAX_WORDS = 300
#: Labelled rows that must hold a word before it can be a feature.
MIN_ROWS = 8
FOLDS = 3
RIDGE = 1.0
#: Probability from which a text counts as toxic.
TOXIC_FROM = 0.3
NEWTON_STEPS = 8


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


@dataclass
class Link:
    """One category's model: sorted word hashes, their weights, those of earlier links, and a bias."""

    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, row: np.ndarray, word: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        present = presence(row, word, self.words, len(earlier))
        return 1 / (1 + np.exp(-(present @ self.weights + earlier @ self.earlier + self.bias)))


def presence(row: np.ndarray, word: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """1 where a row holds a word of the sorted array ``among``."""
    out = np.zeros((n, len(among)), np.float32)
    if len(among) and len(word):
        which = np.minimum(np.searchsorted(among, word), len(among) - 1)
        hit = among[which] == word
        out[row[hit], which[hit]] = 1
    return out


def fit_link(row: np.ndarray, code: np.ndarray, vocabulary: np.ndarray, earlier: np.ndarray, label: np.ndarray) -> Link:
    """Fit one link by Newton steps. ``row`` and ``code`` list each row's distinct words, as places in ``vocabulary``."""
    n, positive = len(label), label.sum()
    total = np.bincount(code, minlength=len(vocabulary))
    hits = np.bincount(code, weights=label[row], minlength=len(vocabulary))
    share = positive / max(1, n)
    uneven = np.abs(hits - share * total) / np.sqrt(total * share * (1 - share) + 1e-9)
    uneven[total < MIN_ROWS] = 0
    chosen = np.sort(np.argsort(-uneven, kind="stable")[:MAX_WORDS])
    chosen = chosen[uneven[chosen] > 3]
    x = np.hstack([presence(row, code, chosen, n), earlier, np.ones((n, 1))]).astype(np.float32)
    penalty = np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(NEWTON_STEPS):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - label) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None].astype(np.float32)).T @ x + np.diag(penalty), slope)
    k = len(chosen)
    return Link(vocabulary[chosen], w[:k], w[k:-1], float(w[-1]))


@dataclass
class Chain:
    """Fitted links by category, in the order in which they are predicted."""

    links: dict[str, Link]

    def predict(self, text: pa.Array) -> dict[str, np.ndarray]:
        words, at = word_hashes(text, ALPHANUMERIC)
        row, out = np.repeat(np.arange(len(text)), np.diff(at)), {}
        for category, link in self.links.items():
            earlier = np.stack([_log_odds(p) for p in out.values()], axis=1) if out else np.zeros((len(text), 0))
            out[category] = link.predict(row, words, earlier)
        return out


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, at = word_hashes(batch.column("text"), ALPHANUMERIC)
        lists = [np.unique(words[a:b]).astype(np.int64) for a, b in zip(at[:-1], at[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int64())), *batch.columns[1:]], ["words", *batch.schema.names[1:]])


def fit_chain(
    documents: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> Chain:
    """Fit a chain on labelled documents; ``labels`` holds the identifier and one 0/1 column per category.

    Rows with a null identifier or label are not used. Without labelled rows, or
    with one class only, a link predicts that class's share for every text.
    """
    limit_batches(documents.sparkSession)
    usable = labels.select(F.col(id_col).alias("id"), *categories).dropna()
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Folds go by identifier, so that the model doesn't depend on how the rows are partitioned.
    fold = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)).alias("__fold")
    rows = texts.join(F.broadcast(sample), "id").select("text", fold, *(F.col(c).cast("double") for c in categories))
    schema = ", ".join(["words array<long>", "__fold long", *(f"`{c}` double" for c in categories)])
    table = rows.mapInArrow(_distinct_words, schema).toArrow().combine_chunks()
    lists = table.column("words").combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int64()))
    row = np.repeat(np.arange(len(lists), dtype=np.int32), np.diff(lists.offsets.to_numpy()) if len(lists) else 0)
    word = lists.flatten().to_numpy().view(np.uint64)
    # Rare words can be no feature; without them the rest is small.
    vocabulary, total = np.unique(word, return_counts=True)
    vocabulary = vocabulary[total >= MIN_ROWS]
    code = np.searchsorted(vocabulary, word).astype(np.int32)
    kept = np.append(vocabulary, 0)[code] == word if len(vocabulary) else np.zeros(len(word), bool)
    row, code = row[kept], code[kept]
    del lists, word, kept
    fold = table.column("__fold").to_numpy()
    labels_of = {c: table.column(c).to_numpy() for c in categories}
    del table
    links, earlier = {}, np.zeros((len(fold), 0))
    for category in categories:
        label = labels_of[category]
        links[category] = fit_link(row, code, vocabulary, earlier, label)
        unseen = np.zeros(len(fold))
        for k in range(FOLDS):
            other, own = fold != k, fold == k
            place = np.cumsum(other) - 1
            link = fit_link(place[row[other[row]]], code[other[row]], vocabulary, earlier[other], label[other])
            place = np.cumsum(own) - 1
            unseen[own] = link.predict(place[row[own[row]]], vocabulary[code[own[row]]], earlier[own])
        earlier = np.hstack([earlier, _log_odds(unseen)[:, None]])
    return Chain(links)


def category_probabilities(text: Column, chain: Chain) -> Column:
    """A struct with the probability of each category, in the chain's order. Null texts count as empty."""

    @F.arrow_udf(", ".join(f"`{c}` double" for c in chain.links))
    def predict(texts: pa.Array) -> pa.Array:
        found = chain.predict(texts)
        return pa.StructArray.from_arrays([pa.array(p, pa.float64()) for p in found.values()], list(found))

    return predict(text)


def drop_toxic(documents: DataFrame, chain: Chain, category: str = "toxic", limit: float = TOXIC_FROM, text_col: str = "text") -> DataFrame:
    """The rows whose probability of ``category`` is under ``limit``, with all their columns."""
    return documents.where(category_probabilities(F.col(text_col), chain)[category] < limit)

"""Language identification with bit-sliced Bloom filters over n-grams.

All languages share one table: each slot is a 64-bit mask with one bit per
language, so that a single lookup answers for every language at once whether it
has an n-gram. A text's bits are counted per language and corrected for the
share of lookups that a filter of that fill answers by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text_arrays import limit_batches, mix, text_bytes

#: Bytes in an n-gram, of which at least MIN_LETTERS are letters.
GRAM, MIN_LETTERS = 5, 2
#: Labelled documents used per language, on average; picked by a hash of the identifier.
DOCUMENTS_PER_LANGUAGE = 3000
#: Share of a language's sampled documents that must hold an n-gram.
MIN_SHARE = 0.01
#: Slots of the shared table, and lookups per n-gram.
SLOTS, LOOKUPS = 1 << 20, 3
#: Languages in one word of a mask; more languages take more words.
WORD = 64
UNKNOWN = "und"
_CHUNK = 1 << 20
_GRAM_BITS = np.uint64(8 * GRAM)
_ONE_GRAM = (np.uint64(1) << _GRAM_BITS) - np.uint64(1)

_LETTERS = np.zeros(256, np.uint8)
for _a, _b in ((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _LETTERS[_a : _b + 1] = np.arange(_a, _b + 1)
_LETTERS[0x41:0x5B] += 0x20


def grams(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chunks of (row, n-gram): every place of every whole text, edges as separators."""
    data, offsets = text_bytes(text)
    data = np.insert(_LETTERS[data], np.repeat(offsets, GRAM - 1), 0)
    offsets = offsets + np.arange(len(offsets)) * (GRAM - 1)
    for a in range(0, len(data) - GRAM + 1, _CHUNK):
        part = data[a : a + _CHUNK + GRAM - 1]
        n = len(part) - GRAM + 1
        code, letters = np.zeros(n, np.uint64), np.zeros(n, np.uint8)
        for k in range(GRAM):
            code = code << np.uint64(8) | part[k : k + n]
            letters += part[k : k + n] != 0
        keep = np.flatnonzero(letters >= MIN_LETTERS)
        yield np.searchsorted(offsets, keep + a, "right") - 1, code[keep]


@dataclass
class LanguageFilter:
    """The shared table, the languages in bit order, each one's chance hits, and the most common language."""

    table: np.ndarray
    languages: list[str]
    chance: np.ndarray
    usual: int

    @classmethod
    def build(cls, pairs: list[tuple[str, int]], sizes: dict[str, int]) -> LanguageFilter:
        """From (language, n-gram) pairs and the number of labelled documents per language."""
        languages = sorted(sizes)
        place = {x: i for i, x in enumerate(languages)}
        table = np.zeros((-(-len(languages) // WORD), SLOTS), np.uint64)
        codes = np.array([g for _, g in pairs], np.int64).astype(np.uint64)
        word, bit = np.divmod(np.array([place[x] for x, _ in pairs], np.int64), WORD)
        for k in range(LOOKUPS):
            np.bitwise_or.at(table, (word, _slots(codes, k)), np.uint64(1) << bit.astype(np.uint64))
        fill = np.array([(table[i // WORD] >> np.uint64(i % WORD) & np.uint64(1)).mean() for i in range(len(languages))])
        return cls(table, languages, fill**LOOKUPS, languages.index(max(languages, key=lambda x: (sizes[x], x))) if languages else -1)

    def predict(self, text: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The language of each text and its share of all corrected counts."""
        hits, total = np.zeros((len(self.languages), len(text))), np.zeros(len(text))
        for row, code in grams(text):
            total += np.bincount(row, minlength=len(text))
            slots = [_slots(code, k) for k in range(LOOKUPS)]
            for word, table in enumerate(self.table):
                mask = np.bitwise_and.reduce([table[s] for s in slots])
                for i in range(WORD * word, min(WORD * (word + 1), len(self.languages))):
                    hits[i] += np.bincount(row[(mask >> np.uint64(i % WORD) & np.uint64(1)).astype(bool)], minlength=len(text))
        own = np.clip(hits - self.chance[:, None] * total, 0, None) / (1 - self.chance[:, None])
        lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return pa.array([UNKNOWN] * len(text)), np.zeros(len(text))
        best = np.where(own.max(axis=0) > 0, own.argmax(axis=0), self.usual)
        score = np.where(lettered, own.max(axis=0) / np.maximum(own.sum(axis=0), 1e-9), 0.0)
        return pa.array([self.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered, strict=True)]), score


def _slots(code: np.ndarray, lookup: int) -> np.ndarray:
    return (mix(code + np.uint64(lookup << 48)) & np.uint64(SLOTS - 1)).astype(np.int64)


def _document_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each language hold each n-gram, per batch."""
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        code = languages.indices.to_numpy()
        found = [np.unique(row.astype(np.uint64) << _GRAM_BITS | gram) for row, gram in grams(batch.column("text"))]
        if found:
            rows = np.unique(np.concatenate(found))
            lang = code[(rows >> _GRAM_BITS).astype(np.int64)].astype(np.uint64)
            pair, n = np.unique(lang << _GRAM_BITS | rows & _ONE_GRAM, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    languages.dictionary.take(pa.array((pair >> _GRAM_BITS).astype(np.int64))),
                    pa.array((pair & _ONE_GRAM).astype(np.int64)), pa.array(n),
                ],
                ["lang", "gram", "n"],
            )


def fit_languages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> LanguageFilter:
    """Learn the n-grams of each language from labelled documents; null texts and labels are not used."""
    limit_batches(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter.build([], {})
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n)))), F.col("lang"))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")
    counts = sample.mapInArrow(_document_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    least = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, max(1.0, MIN_SHARE * min(n, per_language)))))
    common = counts.where(F.col("n") >= F.element_at(least, F.col("lang"))).select("lang", "gram")
    return LanguageFilter.build([tuple(r) for r in common.collect()], sizes)


def predicted_language(text: Column, languages: LanguageFilter) -> Column:
    """A struct with ``lang`` and ``score`` (0 to 1).

    A text without letters, or null, is ``und`` with score 0. A text too short
    for any known n-gram gets the most common language with score 0.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        lang, score = languages.predict(texts)
        return pa.StructArray.from_arrays([lang.cast(pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return predict(text)

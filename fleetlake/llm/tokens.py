"""Token ids of Arrow text columns, encoding each distinct word once."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Distinct words that go to the tokenizer as one string.
_WORDS_PER_CALL = 500
#: Texts whose ids are put together at once.
_TEXTS_PER_STEP = 500


@dataclass
class Pieces:
    """Id sequences stored one after another."""

    ids: np.ndarray
    sizes: np.ndarray

    def __post_init__(self):
        self.starts = np.cumsum(self.sizes) - self.sizes

    def joined(self, codes: np.ndarray) -> np.ndarray:
        """The ids of the sequences numbered ``codes``, one after another."""
        sizes = self.sizes[codes]
        return self.ids[np.repeat(self.starts[codes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]

    def grouped(self, codes: np.ndarray, at: np.ndarray) -> Pieces:
        """Longer sequences: number i joins those that ``codes`` names from ``at[i]`` to ``at[i + 1]``."""
        total = np.append(0, np.cumsum(self.sizes[codes]))
        return Pieces(self.joined(codes), np.diff(total[at]))


def one_thread(content: str) -> Tokenizer:
    """A tokenizer from its JSON that leaves parallel work to Spark's tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(content)


def _encode_words(words: list[str], tokenizer: Tokenizer, divider: tuple[str, int]) -> Pieces:
    """Ids of each word. Words are joined by a special token, at which the ids are cut again."""
    mark, mark_id = divider
    odd = {i: tokenizer.encode(w, add_special_tokens=False).ids for i, w in enumerate(words) if "<|" in w}
    for i in odd:
        words[i] = ""
    calls = [f" {mark} ".join([*words[i : i + _WORDS_PER_CALL], ""]) for i in range(0, len(words), _WORDS_PER_CALL)]
    # One call at a time: an encoding is many times larger than its ids.
    found = [np.array(tokenizer.encode_batch_fast([c], add_special_tokens=False)[0].ids, np.uint32) for c in calls]
    ids = np.concatenate(found) if found else np.zeros(0, np.uint32)
    ends = np.flatnonzero(ids == mark_id)
    sizes = np.diff(np.append(-1, ends)) - 1
    ids = ids[ids != mark_id]
    for i, own in odd.items():
        ids = np.append(ids, np.array(own, np.uint32))
    pieces = Pieces(ids, sizes)
    at = len(ids) - sum(map(len, odd.values()))
    for i, own in odd.items():
        pieces.starts[i], pieces.sizes[i] = at, len(own)
        at += len(own)
    return pieces


def _split(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the number of each word in turn, and where each text's words start."""
    lists = pc.ascii_split_whitespace(text)
    coded = lists.flatten().dictionary_encode()
    at = lists.offsets.to_numpy() if len(lists) else np.zeros(1, np.int64)
    return coded.dictionary, coded.indices.to_numpy(), at - at[0]


def token_ids(text: pa.Array, tokenizer: Tokenizer, divider: tuple[str, int]) -> list[np.ndarray]:
    """Ids of each text, as the tokenizer would give for the whole text; null counts as empty.

    The tokenizer must lower-case, drop white space, never join characters across
    it, and keep marks at a word's end apart from the word, so that words can be
    encoded on their own. ``divider`` is one of its special tokens and its id.
    """
    words, codes, at = _split(text.fill_null(""))
    # Not after capitals: some of them end with a mark once the tokenizer has lower-cased them.
    bare = pc.replace_substring_regex(pc.ascii_lower(words), r"([\p{Ll}\p{Lo}\p{N}])([.,!?]+)$", r"\1 \2")
    parts, part_codes, part_at = _split(bare)
    pieces = _encode_words(parts.to_pylist(), tokenizer, divider).grouped(part_codes, part_at)
    out = []
    for i in range(0, len(text), _TEXTS_PER_STEP):
        edge = at[i : i + _TEXTS_PER_STEP + 1]
        group = pieces.grouped(codes[edge[0] : edge[-1]], edge - edge[0])
        out += np.split(group.ids, np.cumsum(group.sizes)[:-1])
    return out

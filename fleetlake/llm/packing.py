"""Packing of examples into fixed-length training sequences.

Vector bin packing: a sequence has limits on tokens, on segments (examples it
holds parts of) and on loss-bearing tokens. The example whose needs point most
in the direction of what the open sequence has left, by their dot product, is
placed next. When no example fits whole, that one is cut to fill the sequence.

Tasks pack what they read, without a shuffle. What is left at a task's end is
cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm.text_arrays import limit_batches
from fleetlake.llm.tokens import one_thread, token_ids


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


#: Waiting examples that are compared for each place, so that packing time grows with their number only.
POOL = 2048
#: Bytes of text that a task tokenises and packs at once.
GROUP_BYTES = 24 << 20


@dataclass
class Packer:
    """Places examples into sequences; ``pieces`` lists (example, start, length, sequence, offset)."""

    limits: Limits
    next_sequence: int
    pieces: list[tuple[int, int, int, int, int]] = field(default_factory=list)

    def _place(self, example: int, start: int, length: int, offset: int) -> None:
        if length:
            self.pieces.append((example, start, length, self.next_sequence, offset))

    def pack(self, sizes: np.ndarray, silent: np.ndarray) -> None:
        """Pack examples of ``sizes`` tokens, of which the first ``silent`` bear no loss."""
        cap = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], np.float64)
        start = np.zeros(len(sizes), np.int64)
        left, quiet = sizes.copy(), silent.copy()
        for i in np.flatnonzero(sizes >= cap[0]):
            while left[i] >= cap[0] and cap[0] - min(quiet[i], cap[0]) <= cap[2]:
                self._place(int(i), int(start[i]), int(cap[0]), 0)
                self.next_sequence += 1
                start[i], left[i], quiet[i] = start[i] + cap[0], left[i] - cap[0], max(0, quiet[i] - cap[0])
        waiting = np.flatnonzero(left)
        needs = np.stack([left, np.ones(len(left)), left - quiet])[:, waiting] / cap[:, None]
        room, offset, n = cap.copy(), 0, len(waiting)
        while n:
            free, now = room / cap, needs[:, : min(n, POOL)]
            aligned = free @ now
            fits = (now[0] <= free[0]) & (now[1] <= free[1] + 1e-12) & (now[2] <= free[2])
            k = int(np.argmax(aligned * fits))
            whole, i = bool(fits[k]), waiting[k]
            if not whole:
                k = int(np.argmax(aligned))
                i = waiting[k]
            take = int(left[i] if whole else min(left[i], room[0], quiet[i] + room[2]) * (room[1] >= 1))
            if take:
                self._place(int(i), int(start[i]), take, offset)
                offset += take
                room -= [take, 1, max(0, take - quiet[i])]
                start[i], left[i], quiet[i] = start[i] + take, left[i] - take, max(0, quiet[i] - take)
            if left[i]:
                needs[:, k] = np.array([left[i], 1, left[i] - quiet[i]]) / cap
            else:
                n -= 1
                waiting[k], needs[:, k] = waiting[n], needs[:, n]
            if not take or room[0] < 1:
                self.next_sequence += 1
                room, offset = cap.copy(), 0
        if offset:
            self._halve(offset)

    def _halve(self, total: int) -> None:
        """Cut the open sequence of ``total`` tokens into ones whose lengths are powers of two."""
        parts = []
        while self.pieces and self.pieces[-1][3] == self.next_sequence:
            parts.append(self.pieces.pop())
        parts.reverse()
        size = 1 << (total.bit_length() - 1)
        offset = 0
        for example, start, length, *_ in parts:
            while length:
                take = min(length, size - offset)
                self._place(example, start, take, offset)
                start, length, offset, total = start + take, length - take, offset + take, total - take
                if offset == size:
                    self.next_sequence += 1
                    offset, size = 0, 1 << max(0, total.bit_length() - 1)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Arrow batches joined to groups of some megabytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= GROUP_BYTES:
            group = pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
            yield group
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _pack_group(group: pa.Table, packer: Packer, tokenizer: Tokenizer, divider: tuple[str, int], end_id: int) -> Iterator[pa.RecordBatch]:
    column = lambda name: group.column(name).combine_chunks()
    ids = [np.append(x, np.uint32(end_id)) for x in token_ids(column("text"), tokenizer, divider)]
    sizes, silent = np.array([len(x) for x in ids]), np.zeros(len(ids), np.int64)
    if "prompt" in group.column_names:
        prompts = token_ids(column("prompt"), tokenizer, divider)
        ids = [np.append(p, x) for p, x in zip(prompts, ids, strict=True)]
        silent = np.array([len(p) for p in prompts])
        sizes = sizes + silent
    packer.pieces = []
    packer.pack(sizes, silent)
    for a in range(0, len(packer.pieces), 2000):
        example, start, length, sequence, offset = map(np.array, zip(*packer.pieces[a : a + 2000], strict=True))
        tokens = [ids[i][s : s + n].astype("<u4").tobytes() for i, s, n in zip(example, start, length, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [column("id").take(pa.array(example)), *map(pa.array, (start, length, sizes[example], sequence, offset)), pa.array(tokens, pa.binary())],
            ["id", "start", "length", "example_tokens", "sequence_id", "offset", "tokens"],
        )


def _pack(batches: Iterator[pa.RecordBatch], content: str, divider: tuple[str, int], end_id: int, limits: Limits) -> Iterator[pa.RecordBatch]:
    tokenizer = one_thread(content)
    packer = Packer(limits, TaskContext.get().partitionId() << 40)
    for group in _groups(batches):
        # Workers are reused: give back what earlier groups and jobs left in Arrow's pool.
        pa.default_memory_pool().release_unused()
        if group.num_rows:
            yield from _pack_group(group, packer, tokenizer, divider, end_id)
        del group


def pack_examples(
    examples: DataFrame, tokenizer_file: str, end_id: int, divider: tuple[str, int] = ("<|endoftext|>", 49407),
    id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None, limits: Limits = Limits(),
) -> DataFrame:
    """One row per piece: ``id``, ``start``, ``length``, ``example_tokens``, ``sequence_id``, ``offset``, ``tokens``.

    An example is its text's ids and then ``end_id``, so an empty or null text is
    one token. With ``prompt_col``, those tokens come first and bear no loss.
    ``tokens`` holds the piece's ids as little-endian 32-bit integers. Each row is
    packed by itself, repeated and null identifiers included.
    """
    limit_batches(examples.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    columns = {"id": id_col, "text": text_col, **({"prompt": prompt_col} if prompt_col else {})}
    rows = examples.select(*(F.col(v).alias(k) for k, v in columns.items()))
    kind = examples.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        partial(_pack, content=content, divider=divider, end_id=end_id, limits=limits),
        f"id {kind}, start long, length long, example_tokens long, sequence_id long, offset long, tokens binary",
    )

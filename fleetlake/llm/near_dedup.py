"""Near-duplicate detection with an LSH forest over MinHash signatures.

Each text becomes its set of five-word shingles; texts with equal sets collapse
to one representative. Signatures are laid out in several sorted orders, each
starting at another hash value. Neighbours in an order that share the longest
prefixes become candidates: all members of a small region are compared, and a
crowded region is split at deeper prefixes until its parts are small. Every
candidate link between different groups is confirmed on the full sets.

Splitting loses links, so the members of crowded regions are also joined
exactly: two sets that are similar enough share one of their rarest shingles,
and the place of that shingle in each set bounds how large the other can be.

A link at the threshold of 0.75 shares the shortest prefix in a given order
with probability 0.32; that no order shows it has probability 0.0001.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.config import run_folder
from fleetlake.llm.components import connected_components
from fleetlake.llm.joins import small_side
from fleetlake.llm.text_arrays import SPACED, limit_batches, mix, word_hashes

#: Words in a shingle, and the least Jaccard similarity of a link in hundredths.
SHINGLE_WORDS = 5
MIN_PERCENT = 75

#: Sorted orders; hash values that neighbours share at least, and at most, in a prefix.
ORDERS, MIN_DEPTH, MAX_DEPTH = 24, 4, 10
#: Members of a region that are all compared; larger regions are split at deeper prefixes.
REGION = 8
#: Shingles are counted in 2**COUNTER_BITS counters to tell the rare ones.
COUNTER_BITS = 18
_HASHES = ORDERS * MIN_DEPTH
_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_FACTORS = mix(np.arange(101, 101 + _HASHES, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(text: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than five words make one shingle."""
    words, at = word_hashes(text, SPACED)
    rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS if len(rolled) else 0):
        rolled += words[k : k + len(rolled)] * _PLACES[k]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(at[:-1], at[1:], strict=True):
        if b - a < SHINGLE_WORDS:
            own = mix((words[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a))[: b - a]
        else:
            own = np.sort(rolled[a : b - SHINGLE_WORDS + 1])
            own = own[np.append(True, own[1:] != own[:-1])]
        sets.append(own)
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, 16 bits each: one row a set."""
    out = np.empty((len(sets), _HASHES), np.uint16)
    sizes = np.array([len(s) for s in sets])
    i = 0
    while i < len(sets):
        j = max(i + 1, int(np.searchsorted(np.cumsum(sizes[i:]), 1 << 17, "right")) + i)
        values, starts = np.concatenate(sets[i:j]), np.concatenate([[0], np.cumsum(sizes[i : j - 1])]).astype(np.int64)
        for k in range(_HASHES):
            low = np.minimum.reduceat(((values ^ _FACTORS[k]) * _FACTORS[k]) >> np.uint64(32), starts)
            out[i:j, k] = (low * np.uint64(0x9E3779B1)) >> np.uint64(16)
        i = j
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch.column("text"))
        full = [s for s in sets if len(s)]
        rows = iter(signatures(full).astype(">u2")) if full else iter(())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
            ],
            ["id", "n_shingles", "digest", "signature"],
        )


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and order; the key sorts by order, then by hash values."""
    places = (np.arange(ORDERS)[:, None] * MIN_DEPTH + np.arange(MAX_DEPTH)) % _HASHES
    for batch in batches:
        n = batch.num_rows
        if n:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(n, _HASHES, 2)
            keys = np.empty((n, ORDERS, 1 + 2 * MAX_DEPTH), np.uint8)
            keys[:, :, 0] = np.arange(ORDERS)
            keys[:, :, 1:] = values[:, places].reshape(n, ORDERS, -1)
            ids = batch.column("id").take(pa.array(np.repeat(np.arange(n), ORDERS)))
            flat = pa.FixedSizeBinaryArray.from_buffers(pa.binary(keys.shape[2]), n * ORDERS, [None, pa.py_buffer(keys.tobytes())])
            yield pa.RecordBatch.from_arrays([flat.cast(pa.binary()), ids], ["key", "id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs within one sorted range: members of small regions, else closest neighbours.

    A member of a crowded region is also paired with itself, and so is one of a
    region at an end of the range, which may go on in the next range.
    """
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    ids = pa.chunked_array([b.column("id") for b in batches]).combine_chunks()
    keys = np.frombuffer(b"".join(k for b in batches for k in b.column("key").to_pylist()), np.uint8).reshape(len(ids), -1)
    same = keys[1:] == keys[:-1]
    levels = np.concatenate([same[:, :1] & same[:, 1:2] & same[:, 2:3], same[:, 3::2] & same[:, 4::2]], axis=1)
    shared = np.logical_and.accumulate(levels, axis=1).sum(axis=1)
    depth = np.full(len(ids), MAX_DEPTH)
    for d in range(MAX_DEPTH, MIN_DEPTH - 1, -1):
        region = np.concatenate([[0], np.cumsum(shared < d)])
        depth[np.bincount(region)[region] <= REGION] = d
    region = np.concatenate([[0], np.cumsum(shared < MIN_DEPTH)])
    crowded = ids.filter(pa.array((np.bincount(region)[region] > REGION) | (region == 0) | (region == region[-1]))).unique()
    yield pa.RecordBatch.from_arrays([crowded, crowded], ["a", "b"])
    run = shared
    for step in range(1, REGION):
        run = run if step == 1 else np.minimum(run[:-1], shared[step - 1 :])
        near = run >= (MIN_DEPTH if step == 1 else np.maximum(depth[:-step], depth[step:]))
        at = np.flatnonzero(near)
        for i in range(0, len(at), 50_000):
            part = at[i : i + 50_000]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(part)), ids.take(pa.array(part + step))], ["a", "b"])


def _store_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), sets], ["id", "shingles"])


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        shingles = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
        total += np.bincount((shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["slot", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], counts: np.ndarray, min_percent: int) -> Iterator[pa.RecordBatch]:
    """Each set's rarest shingles, with the set's size and the largest partner that may first meet it there.

    With ``left`` shingles from a place on, a partner of size y is similar
    enough only if ``left * (100 + min_percent) >= min_percent * (size + y)``.
    """
    for batch in batches:
        rarest, sizes, largest = [np.zeros(0, np.uint64)], [], [np.zeros(0, np.int64)]
        for own in batch.column("shingles"):
            own = np.frombuffer(own.as_buffer(), np.uint64)
            most = np.arange(len(own), 0, -1) * (100 + min_percent) // min_percent - len(own)
            most = most[100 * most >= min_percent * len(own)]
            order = np.lexsort((own, counts[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]))
            rarest.append(own[order[: len(most)]])
            sizes.append(len(own))
            largest.append(most)
        row = np.repeat(np.arange(len(sizes)), [len(m) for m in largest[1:]])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate(rarest).astype(np.int64)),
                batch.column("id").take(pa.array(row)),
                batch.column("component").take(pa.array(row)),
                pa.array(np.array(sizes, np.int64)[row]),
                pa.array(np.concatenate(largest)),
            ],
            ["shingle", "id", "component", "size", "most"],
        )


def _confirm(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            if 100 * min(len(x), len(y)) < min_percent * max(len(x), len(y)):
                linked.append(False)
                continue
            both = np.sort(np.concatenate([x, y]))
            common = int((both[1:] == both[:-1]).sum())
            linked.append(100 * common >= min_percent * (len(both) - common))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def find_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Per row: ``id``, ``n_shingles`` and ``component_id``, the smallest identifier in its group.

    Texts without words (null, empty, white space) have no shingles and stay
    alone. A row with a null identifier gets a null component and links nothing.
    Rows that repeat an identifier count as one document with the links of each.
    Neighbours on two sides of a range boundary are not compared in that one order.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    folder = run_folder(spark, "near-dedup")
    store = lambda rows, name: rows.write.parquet(f"{folder}/{name}") or spark.read.parquet(f"{folder}/{name}")
    kind = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = store(texts.mapInArrow(_describe, f"id {kind}, n_shingles long, digest binary, signature binary"), "described")
    known = described.where("id is not null and digest is not null")
    classes = store(known.groupBy("digest").agg(F.min("id").alias("first_id")), "classes")
    firsts = known.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi").select("id", "signature")
    order = firsts.mapInArrow(_orders, f"key binary, id {kind}").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    found = order.mapInArrow(_neighbours, f"a {kind}, b {kind}")
    pairs = store(
        found.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("orders")), "pairs"
    )
    crowd = pairs.where("a = b").select(F.col("a").alias("id"))
    members = store(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "members")
    sets = store(
        texts.join(small_side(members), "id", "left_semi").mapInArrow(_store_sets, f"id {kind}, shingles binary"), "sets"
    )

    def confirmed(candidates: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            candidates = candidates.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
        return candidates.mapInArrow(partial(_confirm, min_percent=min_percent), f"a {kind}, b {kind}")

    pairs = pairs.where("a <> b")
    # The closest partner of each document first: it settles most groups, and
    # only candidates between different groups are left to confirm.
    closest = pairs.groupBy("b").agg(F.max_by("a", F.struct("orders", "a")).alias("a")).select("a", "b")
    links = store(confirmed(closest), "closest")
    groups = connected_components(links, f"{folder}/groups")
    side = lambda s: groups.select(F.col("node").alias(s), F.col("component").alias(f"group_{s}"))
    rest = (
        pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
        .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    )
    links = links.union(store(confirmed(rest), "rest"))
    groups = connected_components(links, f"{folder}/all-groups")

    # Members of crowded regions meet at their rarest shingles. Where all that
    # share a shingle are in one group already, there is nothing left to link.
    own = sets.join(small_side(crowd), "id", "left_semi").join(groups, F.col("id") == F.col("node"), "left")
    own = own.select("id", F.coalesce("component", "id").alias("component"), "shingles")
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for slot, n in own.select("shingles").mapInArrow(_count_shingles, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        counts[slot] = n
    rare = store(
        own.mapInArrow(
            partial(_rarest, counts=counts, min_percent=min_percent),
            f"shingle long, id {kind}, component {kind}, size long, most long",
        ),
        "rare",
    )
    mixed = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(F.col("most") >= F.col("size")).alias("open"))
    rare = store(rare.join(mixed.where("low < high and open").select("shingle"), "shingle"), "mixed")
    x, y = rare.where("most >= size").alias("x"), rare.alias("y")
    meet = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
    fits = F.col("y.size").between(F.col("x.size"), F.col("x.most")) & (F.col("x.size") <= F.col("y.most"))
    missed = x.join(y, meet & fits).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    missed = store(confirmed(store(missed.join(pairs, ["a", "b"], "left_anti"), "crowd-pairs")), "crowd")
    if not missed.isEmpty():
        groups = connected_components(links.union(missed), f"{folder}/whole-groups")
    roots = (
        classes.join(groups, classes["first_id"] == groups["node"], "left")
        .select("digest", F.coalesce("component", "first_id").alias("component_id"))
    )
    worded = described.where("digest is not null").join(roots, "digest").select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
    return worded.union(described.where("digest is null").select("id", "n_shingles", "id"))


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest identifier; rows without an identifier stay."""
    found = find_near_duplicates(documents, id_col, text_col)
    drop = found.where(F.col("id") != F.col("component_id")).select(F.col("id").alias(id_col)).distinct()
    folder = run_folder(documents.sparkSession, "near-dedup-drop")
    drop.write.parquet(folder)
    return documents.join(small_side(documents.sparkSession.read.parquet(folder)), id_col, "left_anti").select(documents.columns)

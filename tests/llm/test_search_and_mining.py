"""Search, hard negatives and mixing against plain Python versions. All texts and vectors are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm.hard_negatives import mine_hard_negatives, multiply
from fleetlake.llm.lexical_search import search
from fleetlake.llm.mixing import hypergeometric, mix_sources, split_quotas, training_order

WORDS = [f"w{i}" for i in range(300)]


def plain_search(documents, queries, top):
    """Scores every document for every query, word by word."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = [(i, Counter(words(t)), len(words(t))) for i, t in documents]
    n, total = sum(1 for d in docs if d[2]), sum(d[2] for d in docs)
    holders = Counter(w for _, c, _ in docs for w in c)
    found = []
    for item, text in queries:
        scores = []
        for i, counts, size in docs:
            m = 75 + 25 * size * n // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 12 * m)) for w in words(text) if w in counts
            )
            scores.append((-score, i is None, i or 0, i))
        found += [(item, r + 1, i, -s) for r, (s, _, _, i) in enumerate(sorted(scores)[:top]) if s]
    return found


def test_search_equals_scoring_every_document(spark):
    rnd = random.Random(3)
    text = lambda n: " ".join(WORDS[min(299, int(rnd.expovariate(0.03)))] for _ in range(n))
    documents = [(i, text(rnd.randint(1, 80))) for i in range(3000)] + [(5000 + i, "same Words here") for i in range(60)]
    documents += [(6000, None), (6001, ""), (6002, text(50_000)), (6003, "É w1"), (6004, "... !"), (None, "w299 w298"), (7, "w250 w250")]
    queries = [(f"q{i}", text(rnd.randint(1, 40))) for i in range(20)]
    queries += [("none", "absent"), ("null", None), ("same", "SAME words"), ("twice", "w5 w5 w9"), ("twice", "w5 w5 w9"), (None, "é"), ("empty", "")]
    docs = spark.createDataFrame([(*d, "x", "y") for d in documents], "doc_id long, text string, id string, score string").repartition(7)
    found = search(docs, spark.createDataFrame(queries, "item_id string, text string"), 10)
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_search(documents, queries, 10), key=key)


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.select(docs.doc_id.alias("item_id"), "text")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
    assert search(docs, items).first()["id"] == 1


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 100), (70, 67, 129), (256, 200, 65), (0, 64, 64)])
@pytest.mark.parametrize("size", [300, 1 << 40])
def test_strassen_products_are_exact(shape, size):
    rnd = np.random.default_rng(4)
    m, k, n = shape
    a, b = rnd.integers(-size, size, (m, k)), rnd.integers(-300, 300, (k, n))
    assert (multiply(a, b) == a @ b).all()


def plain_negatives(rows, positives, negatives):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor in (i for i in rows if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(rows[anchor][1], v)) for i, (_, v) in rows.items()}
        best = lambda ids, n: sorted(ids, key=lambda i: (-score[i], i))[:n]
        same = [i for i in rows if i != anchor and rows[i][0] == rows[anchor][0]]
        for p in best(same, positives):
            inside = [i for i in rows if rows[i][0] != rows[anchor][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(anchor, p, r + 1, i, score[p], score[i]) for r, i in enumerate(best(inside, negatives))]
    return found


def test_hard_negatives_equal_comparing_all_rows(spark, monkeypatch):
    rnd = random.Random(6)
    vector = lambda: [rnd.choice([-0.2, -0.1, 0.0, 0.125, 0.3]) for _ in range(40)]
    common = vector()
    rows = [(i, min(6, int(rnd.expovariate(0.7))), common if i % 4 == 0 else vector()) for i in range(600)]
    rows += [(700, None, vector()), (710, 1, None), (720, 1, [None] * 40), (730, 2, [math.nan] * 40), (740, 2, [math.inf] * 40), (None, 1, vector()), (750, 99, vector()), (760, 3, [0.5]), rows[10], rows[10]]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, label int, embedding array<float>, id int, positives int").repartition(5)
    rows = [(i, label, v and [x if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]
    expected = sorted(plain_negatives(rows, 3, 4))
    assert sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 4).collect())) == expected
    monkeypatch.setattr("fleetlake.llm.hard_negatives.LEAST_TILE_ROWS", 16)
    assert sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 4).collect())) == expected
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_splitting_keeps_every_draw(spark):
    rows = spark.createDataFrame([([50, 1000, 7, 0, 3001], "x")], "quotas array<bigint>, name string")
    shards = split_quotas(rows, 3, 1).collect()
    assert sorted(r.shard for r in shards) == list(range(8)) and {r.name for r in shards} == {"x"}
    assert [sum(q) for q in zip(*(r.quotas for r in shards))] == [50, 1000, 7, 0, 3001]
    sizes = [sum(r.quotas) for r in shards]
    assert max(sizes) - min(sizes) <= 3 and min(q for r in shards for q in r.quotas) >= 0


def test_blind_draws_hit_as_often_as_they_should(spark):
    draws = spark.range(40_000).select(hypergeometric(F.lit(30), F.lit(100), F.lit(40), (F.col("id") + 0.5) / 40_000).alias("x"))
    found = {r.x: r["count"] / 40_000 for r in draws.groupBy("x").count().collect()}
    for k in range(31):
        assert abs(found.get(k, 0) - math.comb(30, k) * math.comb(70, 40 - k) / math.comb(100, 40)) < 1e-4
    edges = [(0, 10, 5, 0), (10, 10, 5, 5), (3, 10, 0, 0), (3, 10, 10, 3), (1, 1, 1, 1), (0, 0, 0, 0)]
    rows = spark.createDataFrame(edges, "m long, t long, n long, x long").select("x", hypergeometric(F.col("m"), F.col("t"), F.col("n"), F.lit(0.999)).alias("found"))
    assert all(r.x == r.found for r in rows.collect())


def plain_targets(sizes, weights, most):
    """Shares by weight, the excess dealt anew until no source gives too much."""
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = sum(weights[s] for s in sizes if s not in full)
        share = {s: most * sizes[s] if s in full else rest * weights[s] / open_ for s in sizes}
        above = {s for s in sizes if s not in full and share[s] > most * sizes[s]}
        if not above:
            return share
        full |= above


def test_sources_give_their_targets(spark):
    rnd = random.Random(8)
    rows = [(i, rnd.choice(["a", "a", "a", "b", "c", None, "é"]), "w " * rnd.choice([1, 5, 40, 3000])) for i in range(900)]
    rows += [(1000, "tiny", "one two"), (1001, "b", None), (1002, "empty", ""), (1003, None, " \n"), rows[5], rows[5], (None, "c", "x y z")]
    weights = {"a": 1.0, "b": 2.0, "c": 3.0, None: 1.0, "é": 2.0, "tiny": 30.0, "empty": 1.0}
    docs = spark.createDataFrame([(*r, "k", 1) for r in rows], "doc_id long, source string, text string, key string, size int").repartition(6)
    mix = mix_sources(docs, spark.createDataFrame(list(weights.items()), "source string, weight double"), levels=3)
    found = mix.collect()
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    targets = plain_targets(sizes, weights, 3)
    assert len(found) == len(rows) and targets["tiny"] == 6
    for source in weights:
        mine = [r for r in found if r.source == source]
        assert {r.source_size for r in mine} == {sizes[source]} and all(abs(r.target - targets[source]) < 1e-6 for r in mine)
        assert abs(sum(p.words for r in mine for p in r.places) - targets[source]) <= 1
    assert all(len(r.places) <= 3 and all(0 < p.words <= r.size for p in r.places) for r in found)
    key = lambda r: str(r)
    again = mix_sources(docs.repartition(3), spark.createDataFrame(list(weights.items()), "source string, weight double"), levels=3)
    assert sorted(again.collect(), key=key) == sorted(found, key=key)
    stream = training_order(mix)
    assert stream.agg(F.sum("words")).first()[0] == sum(p.words for r in found for p in r.places)
    assert stream.select("shard").distinct().count() == 8
    assert mix_sources(docs.limit(0), again.limit(0).select("source", F.lit(1.0).alias("weight"))).count() == 0

"""Connected components against plain union-find, and toxicity folds under another partitioning."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.config import run_folder
from fleetlake.llm.components import connected_components, join_minima
from fleetlake.llm.toxicity import fit_chain


def smallest_reachable(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def random_links():
    rnd = random.Random(5)
    return [(rnd.randrange(4000), rnd.randrange(4000)) for _ in range(1800)]


@pytest.mark.parametrize("links", [
    [(9_000, i) for i in range(6_000)] + [(9_001, 9_000), (20_000, 20_001)],
    [(i, i + 1) for i in range(300)],
    random_links(),
    [(1, 2), (2, 1), (1, 2), (7, 5), (5, 6)],
    [],
], ids=["star", "chain", "random", "repeated", "empty"])
def test_every_node_finds_the_smallest(spark, links):
    links = [(a, b) for a, b in links if a != b]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), run_folder(spark, "components"))
    expected = {node: low for node, low in smallest_reachable(links).items() if node != low}
    assert {r.node: r.component for r in found.collect() if r.node != r.component} == expected


def test_minima_of_common_and_rare_keys(spark):
    rows = [(0, v) for v in range(5, 4_000)] + [(k, k * 2) for k in range(1, 900)] + [(k, k) for k in range(1, 900)]
    found = join_minima(spark.createDataFrame(rows, "k long, v long"), "k", "v", len(rows)).collect()
    assert sorted((r.k, r.v, r.low) for r in found) == sorted((k, v, k or 5) for k, v in rows)


def test_the_chain_is_the_same_however_rows_are_dealt(spark):
    rnd = random.Random(3)
    rows = [(i, i % 2, " ".join(rnd.choice(["vile", "a", "b", "c"] if i % 2 else ["kind", "a", "b", "c"]) for _ in range(9))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, toxic int, text string")
    labels = docs.select("doc_id", "toxic", (F.col("doc_id") % 3 == 0).cast("int").alias("other"))
    one, other = (fit_chain(d.select("doc_id", "text"), labels, ["other", "toxic"]).links["toxic"] for d in (docs, docs.orderBy(F.desc("doc_id")).repartition(7)))
    assert (one.words == other.words).all() and np.allclose(one.weights, other.weights, atol=1e-3) and np.allclose(one.earlier, other.earlier, atol=1e-3)

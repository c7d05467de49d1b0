"""Text operators against plain Python versions on small rows.

All texts, addresses, numbers and pages here are made up for the tests.
"""

import hashlib
import io
import os
import random
import re
import tempfile
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm.decontamination import find_benchmark_passages
from fleetlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from fleetlake.llm.html_text import Page, extract_main_text
from fleetlake.llm.language_id import fit_languages, predicted_language
from fleetlake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from fleetlake.llm.packing import Limits, Packer, pack_examples
from fleetlake.llm.pii import KINDS, build_anchors, find_spans, personal_data
from fleetlake.llm.toxicity import category_probabilities, fit_chain
from fleetlake.llm.url_filter import Rule, judged_url
from fleetlake.llm.warc import captures, parse_records, read_records, write_archive

WORDS = [f"w{i}" for i in range(400)]
DIVIDER = ("<|endoftext|>", 49407)


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, ties, nulls, empty and very long texts, a repeated row, and names that clash."""
    base = prose(1, 60)
    texts = [
        (1, base), (2, base.replace(" ", " \t\n", 5)), (3, base + " end"), (4, prose(2, 60)), (5, None), (6, ""), (7, " \n"),
        (8, "one two"), (9, "One  two"), (10, prose(3, 60_000)), (11, prose(3, 60_000) + " more"), (4, prose(2, 60)), (None, base), (12, "é"),
    ]
    rows = [(i, t, "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, digest string, component string").repartition(5).cache()


def test_exact_duplicates(documents):
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in documents.collect()]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t].append(i)
    least = {t: min(i for i in ids if i is not None) for t, ids in groups.items()}
    found = find_exact_duplicates(documents).collect()
    key = lambda x: tuple(str(v) for v in x)
    expected = [(i, least[t], len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows]
    assert sorted([(r.id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=key) == sorted(expected, key=key)
    assert sum(r.kept for r in found) == len(groups)
    kept = drop_exact_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(groups)


def test_a_group_of_copies_over_many_partitions(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).otherwise("same").alias("text"))
    found = find_exact_duplicates(rows).where("group_size > 1").agg(F.count("*"), F.min("keep_id"), F.max("keep_id"), F.max("group_size"), F.sum(F.col("kept").cast("int"))).first()
    assert tuple(found) == (2000, 1, 1, 2000, 1)


def test_near_duplicates(documents):
    found = {r.id: r for r in find_near_duplicates(documents).collect()}
    assert {i: r.component_id for i, r in found.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 10, 12: 12, None: None}
    assert [found[i].n_shingles for i in (1, 3, 5, 6, 7, 8, 12)] == [56, 57, 0, 0, 0, 1, 1]
    assert {r.doc_id for r in drop_near_duplicates(documents).collect()} == {1, 4, 5, 6, 7, 8, 10, 12, None}


def test_links_within_a_crowd_of_similar_texts(spark):
    """2,000 texts share 70% of their shingles with each other; each of the last 200 is just similar enough to one more."""
    form, rows = prose(7, 704), []
    for i in range(2000):
        own = [f"v{i}x{k}" for k in range(150)]
        rows.append((i, " ".join([form, *own])))
        if i >= 1800:
            rows.append((i + 1000, " ".join([form, *own[:30], *(f"u{i}x{k}" for k in range(120))])))
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in rows if i in (0, 1, 1800, 2800, 2801) for w in [t.split()]}
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert 0.69 < alike(0, 1) < 0.71 and 0.75 <= alike(1800, 2800) < 0.76 and alike(1800, 2801) < 0.75
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert {r.id: r.component_id for r in found.collect()} == {i: i - 1000 if i >= 2800 else i for i, _ in rows}


def test_benchmark_passages(spark):
    item = " ".join(WORDS[:20])
    docs = [(1, f"a b {item.upper()}! c"), (2, " ".join(WORDS[:12])), (3, "x, short; one y"), (4, None), (5, ""), (6, prose(4, 5000) + " " + " ".join(WORDS[5:18]))]
    items = [("i1", item), ("i2", "Short one"), ("i3", None), ("i4", "..."), ("i5", item)]
    found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    got = {r.id: (r.n_words, r.n_hit, sorted(r.phrase_items)) for r in found.collect()}
    assert got == {1: (23, 20, ["i1", "i5"]), 2: (12, 0, []), 3: (4, 2, ["i2"]), 4: (0, 0, []), 5: (0, 0, []), 6: (5013, 13, ["i1", "i5"])}


def test_personal_data_equals_plain_expressions(spark):
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+(?:\.[0-9]+){3}"]
    rnd, anchors = random.Random(5), build_anchors()
    for _ in range(5000):
        text = "".join(rnd.choice(["1", "25", ".", ".", "@", "a", "b.c", "-", " ", "+", "é"]) for _ in range(rnd.randint(1, 20)))
        expected = [[m.span() for m in re.finditer(p, text)] for p in plain]
        expected[1] = [(a, b) for a, b in expected[1] if max(map(int, text[a:b].split("."))) <= 255]
        found = find_spans(text, anchors)
        assert [[(a, b) for a, k, b in found if k == kind] for kind in (0, 1)] == expected, text
    row = spark.createDataFrame([("mail a@b.org, card 4111 1111 1111 1111 or +1 (234) 555-1234",), (None,)], "t string")
    assert [[s.kind for s in r.p] for r in row.select(personal_data(F.col("t")).alias("p")).collect()] == [["email", "card", "phone"], []]
    assert KINDS[:4] == ("email", "ip", "card", "phone")


def test_url_rules(spark):
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
    urls = {
        ("example.com", "/en/a"): ("example.com/en/", "block"), ("www.example.com", "/en/"): ("www.example.com/en/", "allow"),
        ("notexample.com", "/en/"): ("com/", "allow"), ("a.org", "/.com/"): (None, "allow"), ("com", ""): (None, "allow"),
        ("", ""): (None, "allow"), ("my-casino.org", "/" + "x" * 5000): (None, "block"),
    }
    rows = spark.createDataFrame(list(urls), "h string, p string").select("h", "p", judged_url(F.col("h"), F.col("p"), rules).alias("j"))
    assert {(r.h, r.p): tuple(r.j) for r in rows.collect()} == urls


@pytest.mark.parametrize("limits", [Limits(), Limits(64, 3, 20)])
def test_packing_keeps_every_token_within_limits(limits):
    rnd = np.random.default_rng(1)
    sizes = rnd.integers(1, 200, 300)
    silent = rnd.integers(0, sizes)
    packer = Packer(limits, 0)
    packer.pack(sizes.copy(), silent.copy())
    seen, sequences = defaultdict(list), defaultdict(list)
    for example, start, length, sequence, offset in packer.pieces:
        seen[example] += range(start, start + length)
        sequences[sequence].append((offset, length, max(0, start + length - max(start, silent[example]))))
    assert all(sorted(seen[i]) == list(range(n)) for i, n in enumerate(sizes))
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:i]) for i in range(len(pieces))]
        assert sum(p[1] for p in pieces) <= limits.tokens and len(pieces) <= limits.segments and sum(p[2] for p in pieces) <= limits.loss_tokens


def test_packed_ids_equal_the_tokenizers(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = documents.select("doc_id", "text").where("doc_id in (1, 5, 10)").union(
        documents.sparkSession.createDataFrame([(20, "It's ΑΣ. <|endoftext|> a<|b|> c 12.5!!\nÉté… don't,.")], "doc_id long, text string")
    )
    pieces = defaultdict(dict)
    for r in pack_examples(odd, path, 2).collect():
        pieces[r.id][r.start] = r.tokens
    for r in odd.collect():
        got = np.frombuffer(b"".join(bytes(v) for _, v in sorted(pieces[r.doc_id].items())), "<u4").tolist()
        assert got == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]


def test_archive_round_trip(spark):
    pages = [(1, "http://a.org/x", "<p>WARC/1.1\r\n\r\né</p>"), (2, None, None), (3, "http://a.org/y", ""), (4, "http://b.org", "<p>WARC/1.1\r\n\r\né</p>")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = captures(read_records(spark, folder)).collect()
    by = {re.search(rb"page: (\d+)", bytes(r.metadata.payload))[1].decode(): r for r in found}
    assert {k: r.response.type for k, r in by.items()} == {"1": "revisit", "2": "revisit", "3": "response", "4": "response"}
    assert bytes(by["4"].response.payload).decode() == pages[3][2] and by["1"].response.refers_to == by["4"].response.record_id
    assert by["1"].response.payload_digest == by["4"].response.payload_digest and by["1"].request is not None
    assert list(parse_records(io.BytesIO(b""))) == []


def test_main_text(spark):
    page = "<nav>menu</nav><div>site news</div><div class='x'><p>Own {0} &amp; text<p>two\n lines</div><script>var a='</p>'</script><footer>f"
    rows = [(i, "http://a.org/", page.format(i)) for i in range(12)] + [(20, None, None), (21, "http://b.org", "<div>site news</div><a")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.main_text for r in found.collect()}
    assert texts == {**{i: f"Own {i} & text" for i in range(12)}, 20: "", 21: "site news"}
    assert Page("<p>out</p><article><h1>T</h1><p>a<br>b<div class=comments>c</div></article>").main_text() == "T\n\na b"


def test_articles_stay_inside_recurring_surroundings(spark):
    page = "<html><body><div>site menu</div><article><p>Own {0}</p></article><div>site notes</div></body></html>"
    rows = [(i, "http://a.org/", page.format(i)) for i in range(12)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.main_text for r in found.collect()} == {i: f"Own {i}" for i in range(12)}


def test_copies_of_a_page_are_no_template(spark):
    page = "<html><body><div>site news</div><div><p>Own {0}</p></div></body></html>"
    rows = [(i, f"http://a.org/{i}", page.format(max(i, 8))) for i in range(20)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.main_text for r in found.collect()} == {i: f"Own {max(i, 8)}" for i in range(20)}


def test_languages_and_toxicity_learn_from_labels(spark):
    say = {"xx": ["karo", "mitu", "selpa", "doru"], "yy": ["bentig", "schrof", "wulde", "gnast"]}
    rnd = random.Random(2)
    rows = []
    for i in range(400):
        lang = "xx" if i % 3 else "yy"
        words = [rnd.choice(say[lang]) + rnd.choice("aeiou") for _ in range(30)]
        rows.append((i, " ".join(words + ["vileword"] * (i % 5 == 0)), lang, int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(None,), ("",), ("12 %",), ("karoa",)], "text string")
    languages = fit_languages(docs.where("doc_id < 300"))
    held = docs.where("doc_id >= 300").select("lang", predicted_language(F.col("text"), languages).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0.5 < r.p.score <= 1 for r in held)
    assert [r.p.lang for r in odd.select(predicted_language(F.col("text"), languages).alias("p")).collect()] == ["und", "und", "und", "xx"]
    chain = fit_chain(docs.where("doc_id < 300"), docs.select("doc_id", "toxic", (F.col("doc_id") % 2).alias("other")), ["other", "toxic"])
    held = docs.where("doc_id >= 300").select("toxic", category_probabilities(F.col("text"), chain)["toxic"].alias("p")).collect()
    assert all((r.p > 0.5) == bool(r.toxic) for r in held)
    assert all(r.p is not None for r in odd.select(category_probabilities(F.col("text"), chain)["toxic"].alias("p")).collect())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert find_exact_duplicates(docs).count() == find_near_duplicates(docs).count() == 0
    assert find_benchmark_passages(docs, docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert fit_languages(docs).predict(pa.array(["a"]))[0].to_pylist() == ["und"]
    assert 0 <= fit_chain(docs, labels, ["toxic"]).predict(pa.array(["a"]))["toxic"][0] <= 1
    assert extract_main_text(spark.createDataFrame([], "url string, html string")).count() == 0

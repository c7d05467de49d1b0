"""Odd texts, pages and names, and the digests of the jobs over a folder. All numbers, addresses and pages are made up for the tests."""

import hashlib
import os
import random
import re
import tempfile
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm import jobs
from fleetlake.llm.decontamination import drop_contaminated, find_benchmark_passages
from fleetlake.llm.exact_dedup import drop_exact_duplicates
from fleetlake.llm.html_text import Page
from fleetlake.llm.language_id import LanguageFilter, grams
from fleetlake.llm.packing import Limits, Packer
from fleetlake.llm.pii import build_anchors, find_spans
from fleetlake.llm.tokens import token_ids
from fleetlake.llm.warc import captures, read_records, write_archive


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    """Cards and phone numbers by one expression each."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    card = [m.span() for m in re.finditer(r"[0-9](?:[ -]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    phone = [m.span() for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return card, phone


def test_cards_and_phone_numbers_equal_plain_expressions():
    rnd, anchors = random.Random(9), build_anchors()
    parts = ["4111 1111", "1111-1111", "1111", "1111 ", "+", "(0)", ".", "-", " ", "0", "79927398713", "x", "5"]
    seen = 0
    for _ in range(20_000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 9)))
        found = find_spans(text, anchors)
        got = tuple([(a, b) for a, k, b in found if k == kind] for kind in (2, 3))
        assert got == plain_spans(text), text
        seen += bool(got[0]) + bool(got[1])
    assert seen > 500


def test_very_long_numbers_are_read():
    text = "0" * 5000 + "1.2.3.4 and " + "9" * 5000 + ".1.1.1"
    assert [(a, k, b) for a, k, b in find_spans(text, build_anchors()) if k == 1] == [(0, 1, 5007)]


@pytest.mark.parametrize(
    "source, text",
    [
        ('<div class="layout with-sidebar"><article><p>Own text</p></article></div><div class=sidebar>x</div>', "Own text"),
        ('<form id="aspnetForm"><article><p>Own text</p></article></form>', "Own text"),
        ('<p class="ad-hoc">Own</p><p class="ad">bought</p><div class="site-footer">f</div>', "Own"),
        ("<article>Teaser</article><p>" + "long text " * 20, "Teaser\n\n" + "long text " * 19 + "long text"),
        ('<main><p>Own text</p><aside><article>Teaser</article></aside><article class="comment">hi</article></main>', "Own text"),
    ],
)
def test_articles_are_kept_whatever_is_around_them(source, text):
    assert Page(source).main_text() == text


def test_ids_of_odd_characters_equal_the_tokenizers():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rnd, characters = random.Random(1), [*"aB1.,!?'\" \n-İYiéÉßΑΣςǅŉﬁ中の가한́̇½²Ⅷ…—​ ªʼŒΐ🙂٣", "'s", "n't", "<|", "|>"]
    texts = ["İYİ!", *("".join(rnd.choice(characters) for _ in range(rnd.randint(1, 12))) for _ in range(10_000))]
    found = token_ids(pa.array(texts), tokenizer, ("<|endoftext|>", 49407))
    assert [t for t, ids in zip(texts, found, strict=True) if list(ids) != tokenizer.encode(t, add_special_tokens=False).ids] == []


def test_packing_time_grows_with_the_number_of_texts():
    took = []
    for n in (20_000, 80_000):
        sizes, packer, start = np.random.default_rng(0).integers(1, 60, n), Packer(Limits(), 0), time.process_time()
        packer.pack(sizes.copy(), np.zeros(n, np.int64))
        took.append(time.process_time() - start)
        assert sum(p[2] for p in packer.pieces) == sizes.sum()
    assert took[1] < 9 * took[0]


def test_many_languages_share_the_filter():
    names = [f"l{i:03}" for i in range(150)]
    words = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}qrstuvwx{chr(97 + i % 26)}" for i in range(150)]
    pairs = [(n, int(g)) for n, w in zip(names, words, strict=True) for _, codes in grams(pa.array([w])) for g in codes.astype(np.int64)]
    found, _ = LanguageFilter.build(pairs, dict.fromkeys(names, 1)).predict(pa.array(words))
    assert sum(a == b for a, b in zip(found.to_pylist(), names, strict=True)) >= 145


def test_large_pages_have_archives_of_their_own(spark):
    pages = [(i, f"http://a.org/{i}", str(i) * (400_000 if i % 5 == 0 else 10)) for i in range(1, 11)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder)
    assert sorted(bytes(r.response.payload).decode() for r in captures(read_records(spark, folder)).collect()) == sorted(p[2] for p in pages)
    assert len([f for f in os.listdir(folder) if f.endswith(".gz")]) == 3
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") != "1"


def test_filters_keep_columns_with_any_name(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    docs = spark.createDataFrame([(1, item, "a", "b"), (2, "else", "c", "d"), (3, "else", "e", "f")], "doc_id long, text string, drop_id string, __key string")
    benchmark = spark.createDataFrame([("i", item)], "item_id string, text string")
    kept = drop_exact_duplicates(drop_contaminated(docs, benchmark))
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(2, "else", "c", "d")]


def test_changed_passages_are_near_matches(spark):
    """Inserted, replaced and missing words hide no passage that keeps four fifths of an item."""
    rnd = random.Random(12)
    fill = lambda n: [f"f{rnd.randint(0, 50)}" for _ in range(n)]
    items = {f"i{n}": [f"{n}x{k}" for k in range(n)] for n in (5, 10, 13, 20, 60)}
    docs, expected = [], {}
    for name, words in items.items():
        for _ in range(12):
            changed = list(words)
            for _ in range(len(words) // 5):
                k = rnd.randrange(len(changed))
                changed[k : k + 1] = rnd.choice([[changed[k], "extra"], ["other"]])
            window = lambda text: max(len(set(text[i : i + len(words)]) & set(words)) for i in range(len(text)))
            text = fill(rnd.randint(0, 90)) + changed + fill(30)
            expected[len(docs)] = [name] if window(text) >= 0.8 * len(words) else []
            docs.append((len(docs), " ".join(text)))
    found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id string, text string"))
    got = {r.id: r for r in found.collect()}
    assert sum(map(bool, expected.values())) > 30
    for i, names in expected.items():
        # A window of 13 words is a phrase match even where too few words are near.
        assert got[i].near_items == [n for n in names if n not in got[i].phrase_items], docs[i]


@pytest.fixture(scope="module")
def folder(spark):
    """A folder with a few documents, pages, labels and benchmark items."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    item = " ".join(f"q{i}" for i in range(14))
    prose = lambda i: " ".join(f"w{(i * 37 + k * k) % 997}" for k in range(60))
    texts = [(i, prose(i), "en", f"s{i % 3}") for i in range(40)]
    texts += [(50, texts[3][1], "en", "s1"), (51, texts[4][1] + " end", "en", None), (52, item, "en", "s2"), (53, "Mail a@b.org or 1.2.3.4", "en", "s2"), (54, None, None, None)]
    tables = {
        "documents": (texts, "doc_id long, text string, lang string, source string"),
        "labels": ([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int"),
        "benchmark": ([("b", item)], "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_jobs_return_digests_of_what_the_operators_find(spark, folder):
    data = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    assert data[53].spans == "email:5:12,ip:16:23" and (data[53].n_email, data[53].n_ip, data[53].n_card) == (1, 1, 0)
    assert data[53].base_sha256 == hashlib.sha256(b"email:5:12,ip:16:23").hexdigest() and data[53].has_personal_data
    assert data[54].base_sha256 == hashlib.sha256(b"").hexdigest() and not data[54].has_personal_data
    passages = {r.doc_id: r for r in jobs.benchmark_contamination(spark, folder).collect()}
    assert (passages[52].n_words, passages[52].n_hit, passages[52].n_items, passages[52].contaminated) == (14, 14, 1, True)
    assert passages[52].items_sha256 == hashlib.sha256(b"b").hexdigest() and not passages[1].contaminated
    near = {r.doc_id: (r.component_id, r.kept) for r in jobs.near_duplicates(spark, folder).collect()}
    assert near[50] == (3, False) and near[51] == (4, False) and near[4] == (4, True)
    assert [tuple(r)[:3] for r in jobs.documents_for_benchmark(spark, folder).collect()] == [("b", 1, 52)]
    mixed = jobs.mixed_documents(spark, folder).collect()
    assert len(mixed) == 45 and abs(sum(r.taken for r in mixed) - sum(r.size for r in mixed)) <= 4


def test_the_pipeline_packs_what_its_filters_keep(spark, folder):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, folder)
    assert {r.id for r in packed.select("id").collect()} == {*range(40), 53, 54}

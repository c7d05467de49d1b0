"""The text operators applied to the tables of one folder.

Each job takes a session and the folder that holds the Parquet tables, reads
them whole and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.config import read_table
from fleetlake.llm.decontamination import contaminated, find_benchmark_passages
from fleetlake.llm.exact_dedup import find_exact_duplicates
from fleetlake.llm.html_text import extract_main_text
from fleetlake.llm.language_id import fit_languages, predicted_language
from fleetlake.llm.lexical_search import search
from fleetlake.llm.mixing import mix_sources
from fleetlake.llm.near_dedup import find_near_duplicates
from fleetlake.llm.packing import pack_examples
from fleetlake.llm.pii import BASE_KINDS, personal_data
from fleetlake.llm.toxicity import TOXIC_FROM, Chain, category_probabilities, fit_chain
from fleetlake.llm.url_filter import Rule, judged_url, url_host, url_path
from fleetlake.llm.warc import archive_folder, archived_field, captures, read_records, write_archive

#: Id that ends each packed document.
END_ID = 2

#: Sites and sections that the corpus takes or leaves.
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    found = find_exact_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def toxicity_chain(documents: DataFrame, folder: str) -> Chain:
    """A chain fitted on the folder's labels: low quality first, then toxic."""
    labels = read_table(documents.sparkSession, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return fit_chain(documents, labels, ["low_quality", "toxic"])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's category probabilities and whether it counts as toxic."""
    documents = read_table(spark, folder, "documents")
    scored = documents.select("doc_id", category_probabilities(F.col("text"), toxicity_chain(documents, folder)).alias("p"))
    return scored.select("doc_id", F.col("p.low_quality").alias("p_low_quality"), F.col("p.toxic").alias("p_toxic"), (F.col("p.toxic") >= TOXIC_FROM).alias("toxic"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which group of near-duplicates each document belongs to, and which one stays."""
    found = find_near_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )


def word_tokenizer() -> str:
    """The tokenizer file for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of documents in training sequences, with a checksum of each piece's ids."""
    pieces = pack_examples(read_table(spark, folder, "documents"), word_tokenizer(), END_ID)
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("phrase_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("phrase_items"), ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"), "near_items",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them; the rest is held out."""
    documents = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    found = predicted_language(F.col("text"), fit_languages(documents.where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and tell how each page was stored."""
    archive = archive_folder(spark)
    write_archive(read_table(spark, folder, "pages"), archive)
    found = captures(read_records(spark, archive))
    return found.select(
        archived_field(F.col("metadata"), "page").cast("long").alias("page_id"),
        "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"),
        archived_field(F.col("metadata"), "same-payload-as").cast("long").alias("refers_to"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = read_table(spark, folder, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"), (F.size("found") > 0).alias("has_personal_data"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = read_table(spark, folder, "pages").select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = pages.withColumn("judged", judged_url(F.col("host"), F.col("path"), URL_RULES))
    return judged.select("page_id", "host", "path", "judged.rule", "judged.verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    found = extract_main_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item, by the words they have in common."""
    found = search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes into a mix of all sources, which weigh 1, 2 and 3 in turn."""
    documents = read_table(spark, folder, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = documents.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))
    taken = F.aggregate("places", F.lit(0).cast("long"), lambda words, place: words + place["words"])
    return mix_sources(documents, weights).select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))

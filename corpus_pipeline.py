"""Turn raw documents into packed training sequences.

Toxic documents, repeated texts, near-duplicates and documents that hold
benchmark passages go; what stays is tokenised and packed. ``run`` stores each
stage's result as Parquet in the cluster's shared folder and reads it again for
the next one, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.config import read_table, run_folder
from fleetlake.llm.decontamination import drop_contaminated
from fleetlake.llm.exact_dedup import drop_exact_duplicates
from fleetlake.llm.jobs import END_ID, toxicity_chain, word_tokenizer
from fleetlake.llm.near_dedup import drop_near_duplicates
from fleetlake.llm.packing import pack_examples
from fleetlake.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain takes for toxic."""
    return drop_toxic(docs, toxicity_chain(docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages cover a twentieth or more."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what stayed and pack it into sequences of at most 4096 tokens."""
    return pack_examples(docs, word_tokenizer(), END_ID)


STAGES = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

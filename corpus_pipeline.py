"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, pseudonymise and tokenise.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns, whatever their names, including nulls.
All stages process texts without truncation, accept null ids, and return empty output for empty
input. Duplicate rows and rows that share an id are processed independently, except that
``deduplicate`` keeps only one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import queries
from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.near_duplicates import drop_near_duplicates
from tillstar.llm.pseudonyms import pseudonymised_text
from tillstar.llm.quality_rules import drop_low_quality
from tillstar.llm.tables import read_corpus_table, materialize
from tillstar.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id from each cluster of exact and near duplicates.

    Null ids sort last, ties are broken arbitrarily, and null text is treated as empty text.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null or empty text never matches."""
    return drop_contaminated(docs, queries.read_benchmark_items(spark, sf_dir))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``. Null text stays null."""
    docs = docs.withColumn("text", pseudonymised_text(queries.get_pseudonym_key(spark)))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document to token ids, with digests of the ids and of the decoded bytes.

    Null or empty text produces no tokens. ``doc_id`` is the only input column retained.
    """
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pseudonyms", replace_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``<sf_dir>/documents.parquet``.

    Each stage's output is materialized to shared scratch storage and read back, so losing an
    executor recomputes at most one stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs

"""Queries that run each text operator with default settings on ``<data_dir>/<name>.parquet`` tables.

Vocabularies are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import literal, literal_list
from tillstar.llm.byte_bpe import ByteVocabulary, encode_documents
from tillstar.llm.decontamination import to_completion_items, flag_contamination
from tillstar.llm.host_reputation import UrlRule, classify_urls
from tillstar.llm.language_model import score_documents
from tillstar.llm.lattice import PieceVocabulary
from tillstar.llm.near_duplicates import cluster_near_duplicates
from tillstar.llm.pseudonyms import pseudonymise
from tillstar.llm.quality_rules import BASE_RULES, evaluate_quality
from tillstar.llm.tables import read_corpus_table
from tillstar.llm.text_encoder import TextEncoder
from tillstar.llm.token_files import read_documents, write_token_files
from tillstar.operators.relational import aggregate_skew_safe
from tillstar.sources.scratch import new_scratch_path

END_OF_DOCUMENT_ID = 2

PSEUDONYM_KEY_CONF = "spark.tillstar.pseudonyms.secret"

# This key is public, so use it for sample data only.
DEMO_PSEUDONYM_KEY = "trial key"

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_PSEUDONYM_KEY)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_completion_items(read_corpus_table(spark, data_dir, "benchmark"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum scores."""
    return flag_contamination(
        _read_documents(spark, data_dir), read_benchmark_items(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "array_join(CAST(leaks.item_id AS ARRAY<STRING>), ',') AS leaked_items",
        *(
            f"coalesce(array_max(leaks.{metric}), 0) AS {metric}"
            for metric in ("score", "question_overlap", "answer_overlap")
        ),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and kinds of replaced values."""
    return pseudonymise(
        _read_documents(spark, data_dir), get_pseudonym_key(spark)
    ).selectExpr(
        "doc_id",
        "text",
        "BIGINT(size(replaced_kinds)) AS n_replaced",
        "array_join(replaced_kinds, ',') AS replaced_kinds",
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, then read back each one's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    encoder = TextEncoder.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    write_token_files(
        _read_documents(spark, data_dir), output_dir, encoder, END_OF_DOCUMENT_ID
    )
    return read_documents(spark, output_dir, as_bytes=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked.

    A page's URL path ends in the id of its document. The page is labelled bad if that document is
    labelled toxic or low quality. Pages with no matching labelled document are unlabelled.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, data_dir, "labels")
    doc_id_pattern = literal(r"^[^?#]*/(\d+)(?:/|\.html)?(?:[?#]|$)")
    doc_id_expr = f"TRY_CAST(regexp_extract(url, {doc_id_pattern}) AS BIGINT) AS doc_id"
    labelled_urls = pages.selectExpr("url", doc_id_expr)
    labelled_urls = labelled_urls.join(
        aggregate_skew_safe(
            labels, ["doc_id"], "any(quality = 0 OR toxic = 1) AS is_bad"
        ),
        "doc_id",
    )
    return classify_urls(pages, labelled_urls, URL_RULES).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it fails a base rule, and whether it passes all rules."""
    base_rule_names = literal_list(rule.name for rule in BASE_RULES)
    return evaluate_quality(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"arrays_overlap(broken_rules, array({base_rule_names})) AS base_failed",
        "kept",
        "array_join(broken_rules, ',') AS broken_rules",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the representative."""
    clusters = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.selectExpr("*", "doc_id <=> class_id AS kept")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on the 90% that is not held out."""
    vocabulary = PieceVocabulary.from_sentencepiece(
        get_vocabulary_path("piece_bpe_32k.model")
    )
    return score_documents(_read_documents(spark, data_dir), vocabulary)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, with SHA-256 digests of the ids and the decoded bytes."""
    vocabulary = ByteVocabulary.from_rank_file(
        get_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    return encode_documents(docs, vocabulary, audited=True).selectExpr(
        "doc_id",
        "BIGINT(size(token_ids)) AS n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for verifying the round trip."""
    return encode_with_digests(_read_documents(spark, data_dir)).drop("token_ids")

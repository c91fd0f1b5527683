"""Tests that each corpus pipeline stage passes its filtered output to the next stage."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    make_edge_case_rows,
    generate_prose,
    table,
)
from tillstar.llm import queries
from tillstar.llm.byte_bpe import ByteVocabulary, decode_documents
from tillstar.llm.tables import SCHEMAS


def write_tables(spark, data_path, texts: list, benchmark_items: list) -> str:
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    table(spark, SCHEMAS["documents"], rows).write.parquet(
        f"{data_path}/documents.parquet"
    )
    benchmark_df = table(spark, SCHEMAS["benchmark"], enumerate(benchmark_items))
    benchmark_df.write.parquet(f"{data_path}/benchmark.parquet")
    return str(data_path)


def test_encodes_only_clean_deduplicated_documents_with_pii_masked(spark, tmp_path):
    clean_text = generate_prose(1, 300)
    benchmark_item = generate_prose(2, 40)
    # Synthetic email address.
    pii_text = f"{generate_prose(3, 80)} ann.lee@mail.example.com"
    texts = [
        clean_text,
        clean_text,
        replace_random_words(clean_text, 1, 1),
        "# " * 50,
        None,
        f"{generate_prose(4, 90)} {benchmark_item}",
        pii_text,
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, texts, [benchmark_item, None])
    )

    vocabulary = ByteVocabulary.from_rank_file(
        queries.get_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    first, last = decode_documents(encoded_df, vocabulary).orderBy("doc_id").collect()
    assert (first.doc_id, first.decoded_sha256) == (
        0,
        hashlib.sha256(clean_text.encode()).hexdigest(),
    )
    assert last.doc_id == 6 and len(last.decoded) == len(pii_text.encode())
    assert (
        last.decoded.startswith(generate_prose(3, 80).encode())
        and b"ann.lee" not in last.decoded
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()


@pytest.mark.parametrize(("stage", "rows_kept"), list(enumerate([8, 12, 15, 15, 15])))
def test_each_stage_handles_edge_cases_and_preserves_columns(
    spark, data_dir, stage, rows_kept
):
    extra_columns = (
        "lang",
        "source",
        "n_chars",
        "kept",
        "leaks",
        "fingerprint",
        "replaced_kinds",
    )
    docs_df = make_documents(spark, make_edge_case_rows(), *extra_columns)
    result_df = corpus_pipeline.STAGES[stage][1](spark, docs_df, data_dir)
    assert len(result_df.collect()) == rows_kept
    assert (
        result_df.columns == docs_df.columns or stage == len(corpus_pipeline.STAGES) - 1
    )

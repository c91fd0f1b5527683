"""Tests for chunked byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    table,
)
from tillstar.llm import queries
from tillstar.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteVocabulary,
    find_chunk_boundaries,
    decode_documents,
    encode_documents,
    merge_chunk_boundaries,
)
from tillstar.llm.tables import read_corpus_table

FRAGMENTS = [
    *sorted(set("".join(filter(None, EDGE_CASE_TEXTS)))),
    "'ll",
    "'re",
    "   ",
    "aaaaaaa",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def vocabulary() -> ByteVocabulary:
    return ByteVocabulary.from_rank_file(
        queries.get_vocabulary_path("byte_bpe_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS)
def test_bpe_merges_match_tiktoken(vocabulary, library_ids, text):
    [ids] = vocabulary.encode_pieces([vocabulary.splitter.findall(text)])
    assert ids.tolist() == library_ids(text)


@settings(deadline=None, database=None, max_examples=1000)
@given(TEXTS, st.integers(1, 30), st.integers(0, 20))
def test_merged_chunk_boundaries_match_unchunked_text(
    vocabulary, text, chunk_size, overlap
):
    splitter = vocabulary.splitter
    chunks = [
        find_chunk_boundaries(
            text[start : start + chunk_size + overlap], start, splitter
        )
        for start in range(0, len(text), chunk_size)
    ]
    assert merge_chunk_boundaries(text, chunks, splitter) == [
        0,
        *(m.end() for m in splitter.finditer(text)),
    ]


@pytest.mark.parametrize(
    ("chunk_chars", "overlap_chars"), [(17, 0), (40, 25), (32_768, 256)]
)
def test_edge_case_rows_round_trip_exactly(
    spark, configure, vocabulary, library_ids, chunk_chars, overlap_chars
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    long_word = "".join(random.Random(1).choices("abcdeé", k=50_000))
    rows = [
        *make_edge_case_rows(10_000),
        (60, f"a {long_word} b"),
        (61, "🙂a " * 20_000),
    ]
    rows.append((62, "<|endoftext|>"))
    docs = make_documents(spark, rows, "start", "token_ids", "fingerprint")
    encoded_df = encode_documents(docs, vocabulary, chunk_chars, overlap_chars)
    expected = [
        (doc_id, library_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert sort_rows(values(decode_documents(encoded_df, vocabulary))) == sort_rows(
        expected
    )


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, vocabulary):
    partial_utf8_id = vocabulary.ranks[b"\xc3"]
    token_id_lists = [
        [partial_utf8_id],
        [],
        None,
        [0, None],
        [50_256],
        [-1],
        [2**40],
        [0],
    ]
    encoded_df = table(
        spark, "decoded INT, token_ids ARRAY<BIGINT>", enumerate(token_id_lists)
    )
    decoded = values(decode_documents(encoded_df.coalesce(1), vocabulary), "decoded")
    assert decoded == [b"\xc3", b"", None, None, None, None, None, b"!"]


def test_empty_input_returns_no_rows(spark):
    assert queries.encode_with_digests(make_documents(spark, [])).isEmpty()


def test_query_digests_match_tiktoken_ids_and_original_bytes(
    spark, data_dir, library_ids
):
    expected = []
    for doc_id, text, *_ in values(read_corpus_table(spark, data_dir, "documents")):
        ids = np.array(library_ids(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(values(queries.encoding_round_trip(spark, data_dir))) == sorted(
        expected
    )

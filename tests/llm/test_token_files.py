"""Tests that patched blocks round-trip losslessly and token files match the tokenizer output."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
)
from tillstar.llm import queries
from tillstar.llm.arrays import RaggedArray
from tillstar.llm.memo import TokenCache
from tillstar.llm.patched_blocks import pack, unpack
from tillstar.llm.tables import read_corpus_table
from tillstar.llm.text_encoder import TextEncoder
from tillstar.llm.token_files import read_documents, read_range, write_token_files

FRAGMENTS = [
    *sorted(set("".join(filter(None, EDGE_CASE_TEXTS)))),
    "'ll",
    "<|endoftext|>",
    " the",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder.from_file(queries.get_vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(queries.get_vocabulary_path("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=300)
@given(
    count=st.integers(0, 700),
    bits=st.integers(0, 32),
    percentile=st.floats(1, 100),
    start=st.integers(0, 700),
    stop=st.integers(0, 800),
)
def test_pack_round_trips_arbitrary_values_and_slices(
    count, bits, percentile, start, stop
):
    rng = np.random.default_rng(count)
    numbers = rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    segment = pack(numbers, percentile)
    assert unpack(segment).tolist() == numbers.tolist()
    assert unpack(segment, start, stop).tolist() == numbers[start:stop].tolist()


def test_outliers_do_not_increase_bit_width_and_corruption_is_detected():
    numbers = 1_000_000 + np.arange(12_800) % 16
    numbers[::100] = 2**32 - 1
    segment = pack(numbers)
    assert unpack(segment).tolist() == numbers.tolist()
    assert (
        8 * len(segment) / len(numbers)
        < 5.5
        < 8 * len(pack(numbers, 100)) / len(numbers)
    )
    for corrupted in (segment[:-1], b"x" + segment[1:]):
        with pytest.raises(ValueError):
            unpack(corrupted)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(library_ids, texts)
    )


def test_supports_other_tokenizers_and_special_tokens_as_text():
    path, texts = queries.get_vocabulary_path("word_bpe_49k.json"), [
        generate_prose(1, 50),
        "",
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in TextEncoder.from_file(path).encode(pa.array(texts))
    ] == expected
    path = queries.get_vocabulary_path("byte_bpe_50k.json")
    literal_encoder = TextEncoder.from_file(path, specials_as_text=True)
    assert 50256 not in literal_encoder.encode(pa.array(["a <|endoftext|>"])).values


def test_full_cache_returns_correct_ids_and_retains_earliest_entries():
    cache = TokenCache(capacity=1000)
    cache_misses = []

    def encode(uncached_words):
        words = uncached_words.cast(pa.string()).to_pylist()
        cache_misses.extend(words)
        return RaggedArray(np.array(list(map(int, words))), np.arange(len(words) + 1))

    words = list(map(str, range(100)))
    assert cache.look_up(pa.array(["0"]), encode).values.tolist() == [0]
    assert (
        cache.look_up(pa.array(words * 2), encode).values.tolist() == [*range(100)] * 2
    )
    assert cache.look_up(pa.array(["0", "99"]), encode).values.tolist() == [0, 99]
    assert cache_misses == [*words, "99"]


def test_token_files_store_edge_case_rows_in_order_and_support_range_reads(
    spark, configure, many_tasks, encoder, library_ids, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = make_edge_case_rows() + [(-n, generate_prose(n, n)) for n in range(1, 40)]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_documents(spark, rows, "start", "part", "text_hash"),
        output_dir,
        encoder,
        2,
    )
    doc_ids, offsets, ids = zip(
        *values(read_documents(spark, output_dir).orderBy("start")), strict=True
    )

    expected = [(doc_id, [*library_ids(text), 2]) for doc_id, text in rows]
    assert sort_rows(zip(doc_ids, ids, strict=True)) == sort_rows(expected)
    assert list(doc_ids) == [*sorted(doc_ids[:-1]), None]
    assert list(offsets) == np.cumsum([0, *map(len, ids[:-1])]).tolist()
    chunks = values(
        read_range(spark, output_dir, 333, 9000).orderBy("start"), "token_ids"
    )
    assert len(chunks) > 1 and np.array_equal(
        np.concatenate(chunks), np.concatenate(ids)[333:9000]
    )


def test_empty_input_writes_empty_token_stream(spark, encoder, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path / "tokens"), encoder, 2)
    assert read_documents(spark, str(tmp_path / "tokens")).isEmpty()


def test_query_returns_offset_and_checksum_per_document(spark, data_dir, library_ids):
    expected, offset = [], 0
    for doc_id, text, *_ in sorted(
        values(read_corpus_table(spark, data_dir, "documents"))
    ):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert sorted(values(queries.token_stream(spark, data_dir))) == expected

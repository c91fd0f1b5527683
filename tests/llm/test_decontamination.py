"""Tests for block-max WAND against exhaustive BM25, and for detecting synthetic benchmark leaks."""

import re
from collections import Counter
from math import log

import numpy as np
import pytest

from tests.building import values
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    table,
)
from tillstar.llm import queries
from tillstar.llm.arrays import RaggedArray
from tillstar.llm.bm25 import Bm25Index, CollectionStats
from tillstar.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    flag_contamination,
)
from tillstar.llm.tables import read_corpus_table

ITEMS_SCHEMA = "item_id BIGINT, question STRING, answer STRING"


@pytest.mark.parametrize(
    ("block_size", "threshold"), [(1, 0.3), (4, 0.55), (16, 0.1), (500, 0.8)]
)
def test_search_matches_exhaustive_bm25(block_size, threshold):
    rng = np.random.default_rng(block_size)
    entries = [rng.zipf(1.3, rng.integers(1, 20)) % 300 for _ in range(150)]
    search_queries = [rng.zipf(1.3, size) % 400 for size in range(0, 120, 3)]
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))

    def bm25(entry, query) -> float:
        norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        return sum(
            log(151 / (doc_freqs[term] + 0.5)) * count * 2.2 / (count + norm)
            for term, count in Counter(entry).items()
            if term in query
        )

    scores = {
        (q, e): bm25(entry, set(query)) / bm25(entry, set(entry))
        for q, query in enumerate(search_queries)
        for e, entry in enumerate(entries)
    }
    terms, counts = np.array(sorted(doc_freqs.items())).T
    stats = CollectionStats(terms, counts, len(entries), mean_length)
    index = Bm25Index(RaggedArray.of_rows(entries), stats, threshold, block_size)
    hits = index.search(
        RaggedArray.of_rows(list(map(index.term_numbers, search_queries)))
    )
    expected = {pair: score for pair, score in scores.items() if score >= threshold}
    assert expected and {(q, e): score for q, e, score in hits} == pytest.approx(
        expected
    )


def test_common_terms_select_no_blocks_but_contribute_to_score():
    common_terms = np.arange(10)
    entries = [
        np.append(common_terms, [1000 + 2 * n, 1001 + 2 * n]) for n in range(400)
    ]
    terms, counts = np.unique(np.concatenate(entries), return_counts=True)
    index = Bm25Index(
        RaggedArray.of_rows(entries), CollectionStats(terms, counts, 500, 12), 0.55
    )
    _, blocks = index._led_blocks(
        np.zeros(10, np.int64), index.term_numbers(common_terms)
    )
    assert len(blocks) == 0

    # Matching only one of an entry's two rare terms scores below the threshold.
    search_queries = [
        common_terms,
        np.array([1014]),
        np.append(common_terms, 1014),
        np.array([-5]),
    ]
    hits = index.search(
        RaggedArray.of_rows(list(map(index.term_numbers, search_queries)))
    )
    assert [(query, entry) for query, entry, _ in hits] == [(2, 7)]


def test_detects_obfuscated_leaks_and_ignores_incidental_word_overlap(spark):
    question = generate_prose(1, 40)
    answer = generate_prose(2, 10)
    essay = generate_prose(3, 300)
    expected_by_snippet = {
        f"{question} {answer}": [(1, 1.0, 1.0)],
        f"Q: {question.upper().replace(' ', ' * ')} A: unknown": [(1, 1.0, 0.0)],
        f"{question} {generate_prose(4, 20)} {answer}": [(1, 1.0, 1.0)],
        replace_random_words(essay, 10, 1): [(2, pytest.approx(0.95, abs=0.04), 0.0)],
        " ".join(sorted(question.split())): [],
        " ".join(question.split()[:7]): [],
    }
    texts = [
        f"{generate_prose(5, 700)} {snippet} {generate_prose(6, 90)}"
        for snippet in expected_by_snippet
    ]
    items = [(1, question, answer), (2, essay, None)]
    items += [(n, generate_prose(n, 30), "") for n in range(10, 40)]
    flagged_df = flag_contamination(
        make_documents(spark, enumerate(texts)), table(spark, ITEMS_SCHEMA, items)
    )
    assert "Exchange" not in get_physical_plan(flagged_df)
    actual = [
        [(leak[0], *leak[2:]) for leak in leaks]
        for leaks in values(flagged_df, "leaks")
    ]
    assert actual == list(expected_by_snippet.values())


def test_detects_item_at_every_offset(spark):
    item = generate_prose(1, 64)
    texts = [
        f"{generate_prose(2, offset)} {item} {generate_prose(3, offset % 5)}"
        for offset in range(140)
    ]
    flagged_df = flag_contamination(
        make_documents(spark, enumerate(texts)),
        table(spark, ITEMS_SCHEMA, [(1, item, None)]),
    )
    assert values(flagged_df, "leaks[0].score") == pytest.approx([1] * 140)


def test_edge_case_results_are_independent_of_index_sharding(spark):
    long_text_suffix = " ".join(generate_prose(51, 30_000).split()[-30:])
    items = [
        (None, generate_prose(50, 40), None),
        *[(7, long_text_suffix, "")] * 2,
        (8, None, long_text_suffix),
    ]
    items = table(spark, ITEMS_SCHEMA, [*items, (9, None, None), (10, "one", "")])
    docs = make_documents(spark, make_edge_case_rows(), "leaks", "score")
    expected_leaks = {50: [None], 51: [7, 8]}
    results = [
        flag_contamination(docs, items, ContaminationConfig(shard_words=size))
        for size in (10**6, 25)
    ]
    assert sort_rows(values(results[0])) == sort_rows(values(results[1]))
    actual = values(results[0], "doc_id", "leaks.item_id")
    assert actual == [
        (doc_id, expected_leaks.get(doc_id, [])) for doc_id, _ in make_edge_case_rows()
    ]
    assert values(drop_contaminated(docs, items)) == [
        r for r in values(docs) if r[0] not in expected_leaks
    ]


def test_handles_empty_documents_or_items(spark):
    items = table(spark, ITEMS_SCHEMA, [(1, generate_prose(1, 20), None)])
    assert flag_contamination(make_documents(spark, []), items).isEmpty()
    docs = make_documents(spark, [(1, generate_prose(1, 20))])
    assert values(flag_contamination(docs, items.limit(0)), "leaks") == [[]]


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    def read_normalized_texts(table_name: str) -> list[tuple]:
        rows = values(read_corpus_table(spark, data_dir, table_name))
        return [
            (row[0], " ".join(re.findall(r"\w+", row[1].casefold()))) for row in rows
        ]

    items = read_normalized_texts("benchmark")
    expected = [
        doc_id
        for doc_id, text in read_normalized_texts("documents")
        if any(item in text for _, item in items)
    ]
    contaminated_df = queries.benchmark_leaks(spark, data_dir).filter("contaminated")
    assert expected and sorted(values(contaminated_df, "doc_id")) == expected

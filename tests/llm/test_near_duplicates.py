"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations
from math import log
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import values
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
)
from tillstar.llm import near_duplicates, queries
from tillstar.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillstar.llm.tables import read_corpus_table
from tillstar.llm.weighted_sampling import weighted_minhash
from tillstar.llm.words import hash_words, build_shingles

STANDALONE_SYMBOLS_PATTERN = rf"(?<!\S)[{re.escape(punctuation)}]+(?!\S)"


def brute_force_clusters(rows) -> list[tuple]:
    shingle_counts = {}
    for _, text in rows:
        words = re.findall(
            rf"[^\W_]+|{STANDALONE_SYMBOLS_PATTERN}", (text or "").lower()
        )
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingle_counts[text or ""] = Counter(
            hash(tuple(words[start : start + 5])) for start in starts
        )
    doc_freqs = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        s: 1 - 0.5 * log(max(n - 1, 1)) / log(len(shingle_counts) + 1)
        for s, n in doc_freqs.items()
    }
    vectors = {
        text: {s: n * idf[s] for s, n in counts.items()}
        for text, counts in shingle_counts.items()
    }
    totals = {text: sum(vector.values()) for text, vector in vectors.items()}
    shared_shingles = {
        text: {s for s in counts if doc_freqs[s] > 1}
        for text, counts in shingle_counts.items()
    }
    clusters = {text: {text} for text in vectors}
    for a, b in combinations(vectors, 2):
        intersection = sum(
            min(vectors[a][s], vectors[b][s])
            for s in shared_shingles[a] & shared_shingles[b]
        )
        if intersection and intersection >= 0.8 * (
            totals[a] + totals[b] - intersection
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))

    def min_doc_id(cluster: set):
        return min(
            (
                doc_id
                for doc_id, text in rows
                if doc_id is not None and (text or "") in cluster
            ),
            default=None,
        )

    return [(doc_id, min_doc_id(clusters[text or ""])) for doc_id, text in rows]


def test_word_hashes_ignore_only_case_and_punctuation():
    texts = ["Été, the   LONGWINDEDWORDS!", "“été” the longwindedwords"]
    texts.append("été the longwindedwordz")
    first, second, third, empty = build_shingles(
        hash_words(pa.array([*texts, " - "])), 5
    )
    assert first == second and first != third and len(empty) == 0


def test_only_standalone_symbols_count_as_words():
    texts = pa.array(["| a, |\n(b) <=", "| a | b <=", "| a | b >=", "", "#"])
    first, second, third, empty, single_symbol = map(
        list, hash_words(texts, with_symbols=True)
    )
    assert first == second != third and list(
        map(len, (first, empty, single_symbol))
    ) == [5, 0, 1]


@pytest.mark.parametrize("size", [10, 3000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(-(2**63), 2**63, size)
    weights_a = rng.uniform(0.2, 6, size)
    weights_b = weights_a * rng.uniform(0.3, 2, size)
    signatures = [
        weighted_minhash(elements, weights, 2000) for weights in (weights_a, weights_b)
    ]
    collision_rate = np.mean(np.equal(*signatures))
    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collision_rate == pytest.approx(jaccard, abs=0.04)


@pytest.mark.parametrize("cell_shingles", [900, 250_000])
def test_clusters_match_brute_force_for_transitive_duplicates(
    spark, configure, many_tasks, cell_shingles
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "13"})
    rng = random.Random(3)
    texts = [generate_prose(seed, 200) for seed in range(100, 104)]
    for seed in range(200):
        texts.append(
            replace_random_words(
                rng.choice(texts), rng.choice([0, 1, 3, 4, 5, 8]), seed
            )
        )
    rows = [
        *enumerate(texts, start=100),
        *make_edge_case_rows(),
        (60, replace_random_words(generate_prose(51, 30_000), 50, 0)),
    ]
    docs = make_documents(spark, rows, "fingerprint", "class_id", "block")
    actual = values(
        cluster_near_duplicates(docs, SimilarityConfig(cell_shingles=cell_shingles))
    )
    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows))
    assert (60, 51) in actual and 30 < len({class_id for _, class_id in actual}) < 150


def test_isolated_pair_is_clustered_at_80_percent_similarity_threshold(spark):
    def make_numbered_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    menu = make_numbered_text("entry", 30).replace(" ", " | ")
    texts = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 80),
        make_numbered_text("b", 100),
        make_numbered_text("b", 79),
    ]
    texts += [menu, menu.replace("entry15", "changed")]
    clusters_df = cluster_near_duplicates(make_documents(spark, enumerate(texts)))
    assert sorted(values(clusters_df)) == list(enumerate([0, 0, 2, 3, 4, 4]))


def test_bucket_members_are_clustered_when_neither_matches_pivot(spark):
    prefix = generate_prose(1, 400)
    suffix = generate_prose(2, 160)
    rows = [
        (1, prefix),
        (2, f"{prefix} {suffix} first"),
        (3, f"{prefix} {suffix} second"),
    ]
    clusters_df = cluster_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(bands=1, band_samples=1)
    )
    assert sorted(values(clusters_df)) == [(1, 1), (2, 2), (3, 2)]


def test_distinct_clusters_sharing_a_bucket_skip_pairwise_comparison(
    spark, monkeypatch
):
    def assert_no_unresolved_members(
        members, similarity, original_fn=near_duplicates._unsettled
    ):
        label_counts_df = members.groupBy("bucket").agg(
            F.count_distinct("label").alias("n")
        )
        assert not label_counts_df.filter("n > 1").isEmpty()
        assert original_fn(members, similarity).isEmpty()
        return original_fn(members, similarity)

    monkeypatch.setattr(near_duplicates, "_unsettled", assert_no_unresolved_members)
    originals = [
        f"{generate_prose(1, 400)} {generate_prose(seed, 90)}" for seed in (2, 3)
    ]
    rows = [(n, replace_random_words(originals[n % 2], 1, n)) for n in range(200)]
    clusters_df = cluster_near_duplicates(make_documents(spark, rows))
    assert sorted(values(clusters_df)) == [(n, n % 2) for n in range(200)]


def test_keeps_one_row_per_cluster_with_skewed_input(spark):
    text = generate_prose(1, 300)
    other_text = generate_prose(2, 50)
    rows = [(n, text) for n in range(10, 400)] + [
        (n, replace_random_words(text, 1, n)) for n in range(400, 800)
    ]
    rows += [(None, text), (10, other_text), (10, other_text), (None, None), (None, "")]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, rows, "fingerprint", "copy")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "fingerprint", "copy"]
    expected = [(10, text, "copy"), (10, other_text, "copy"), (None, "", None)]
    actual = values(deduplicated_df, "doc_id", "coalesce(text, '')", "copy")
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    rows = values(read_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in brute_force_clusters(rows)
    ]
    assert sorted(values(queries.duplicate_classes(spark, data_dir))) == sorted(
        expected
    )

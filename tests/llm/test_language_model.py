"""Tests for lattices against brute-force segmentation, and for scores against reference counts."""

import re
import zlib
from collections import Counter
from math import log, log10, prod

import numpy as np
import pyarrow as pa
import pytest

from tests.building import values
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
)
from tillstar.llm import queries
from tillstar.llm.language_model import TrainingConfig, score_documents
from tillstar.llm.lattice import Lattice, PieceVocabulary
from tillstar.llm.tables import read_corpus_table

PIECE_WEIGHTS = {
    " ": 5,
    " a": 4,
    "a": 3,
    "b": 3,
    "ab": 2,
    "ba": 2,
    "bab": 1,
    "é": 1,
    "  ": 9,
    "a b": 9,
}
VOCABULARY = PieceVocabulary(
    {piece.encode(): weight for piece, weight in PIECE_WEIGHTS.items()}
)
PIECE_PROBABILITIES = dict(
    zip(VOCABULARY.pieces, VOCABULARY.probabilities, strict=True)
)


def enumerate_segmentations(data: bytes) -> list[list[bytes]]:
    prefixes = [piece for piece in PIECE_PROBABILITIES if data.startswith(piece)]
    return (
        [
            [p, *rest]
            for p in prefixes
            for rest in enumerate_segmentations(data[len(p) :])
        ]
        if data
        else [[]]
    )


def marginal_probability(word: str, probabilities: dict = PIECE_PROBABILITIES) -> float:
    return sum(
        prod(map(probabilities.get, path))
        for path in enumerate_segmentations(f" {word}".encode())
    )


def expected_uses(words: list[str]) -> Counter:
    piece_counts = Counter()
    for word in words:
        for path in enumerate_segmentations(f" {word}".encode()):
            for piece in path:
                piece_counts[piece] += prod(
                    map(PIECE_PROBABILITIES.get, path)
                ) / marginal_probability(word)
    return piece_counts


def reference_base_results(rows) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]

    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0

    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total, results = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        results.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                score,
            )
        )
    return results


def assert_base_results_match(actual: list[tuple], rows) -> None:
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(reference_base_results(rows)), strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5] == pytest.approx(
            expected_row[5], rel=1e-9
        )
        assert -np.inf < actual_row[6] < 0


def test_forward_backward_matches_brute_force_segmentation():
    words = ["ababab", "", "b", "aéb", "数a", "babab"]
    counts = np.array([1, 2, 3, 1, 1, 4])
    lattice = Lattice(pa.array(words), VOCABULARY)
    log_probs = np.log(VOCABULARY.probabilities)
    assert lattice.log_marginals(log_probs) == pytest.approx(
        [log(marginal_probability(word)) for word in words]
    )
    piece_counts = expected_uses(np.repeat(words, counts))
    assert lattice.expected_uses(log_probs, counts) == pytest.approx(
        [piece_counts[p] for p in PIECE_PROBABILITIES]
    )


def test_long_word_does_not_underflow():
    lattice = Lattice(pa.array(["z" * 20_000]), VOCABULARY)
    expected = log(PIECE_PROBABILITIES[b" "]) + 20_000 * log(PIECE_PROBABILITIES[b"z"])
    assert lattice.log_marginals(np.log(VOCABULARY.probabilities)) == pytest.approx(
        [expected]
    )


def test_text_without_spaces_is_split_into_short_segments():
    repeats = 100_000
    log_probs = np.log(VOCABULARY.probabilities)
    lattice = Lattice(pa.array(["数abab" * repeats, "ab"]), VOCABULARY)
    assert len(list(lattice._steps())) == 3
    log_prob_per_repeat = log(
        marginal_probability("数abab") / PIECE_PROBABILITIES[b" "]
    )
    expected = [
        log(PIECE_PROBABILITIES[b" "]) + repeats * log_prob_per_repeat,
        log(marginal_probability("ab")),
    ]
    assert lattice.log_marginals(log_probs) == pytest.approx(expected)


def test_long_unsplittable_segment_counts_each_byte_once():
    lattice = Lattice(pa.array(["ab" * 2000]), VOCABULARY)
    piece_counts = lattice.expected_uses(np.log(VOCABULARY.probabilities), np.ones(1))
    assert piece_counts @ list(map(len, VOCABULARY.pieces)) == pytest.approx(4001)


def test_score_is_marginal_likelihood_with_weights_fit_on_training_rows_only(spark):
    docs = make_documents(spark, [(1, "abab BA"), (2, "bab"), (3, "ab\nzé bbb")])
    piece_counts = expected_uses(["abab", "ba", "bab"])
    eos_prob = 3 / (piece_counts.total() + 4)
    probabilities = {
        p: (piece_counts[p] + 2 * prior) / (piece_counts.total() + 2) * (1 - eos_prob)
        for p, prior in PIECE_PROBABILITIES.items()
    }
    expected = log10(
        prod(marginal_probability(word, probabilities) for word in ("ab", "zé", "bbb"))
        * eos_prob
    )
    scores_df = score_documents(
        docs, VOCABULARY, "doc_id = 3", TrainingConfig(prior_pieces=2)
    )
    assert values(scores_df.filter("held_out"), "score") == pytest.approx([expected])


def test_edge_case_scores_are_independent_of_max_common_words(spark, many_tasks):
    rows = make_edge_case_rows() + [(n, generate_prose(n, 60)) for n in range(100, 130)]
    docs = make_documents(spark, rows, "word", "score", "held_out")
    scores = []
    for size in (1, 500, 10**6):
        actual = values(
            score_documents(
                docs, VOCABULARY, training=TrainingConfig(max_common_words=size)
            )
        )
        assert_base_results_match(actual, rows)
        scores.append(sorted(row[-1] for row in actual))
    assert scores[0] == pytest.approx(scores[1]) and scores[1] == pytest.approx(
        scores[2]
    )


def test_handles_empty_training_set_and_empty_input(spark):
    rows = [(None, "a b")]
    assert_base_results_match(
        values(score_documents(make_documents(spark, rows), VOCABULARY)), rows
    )
    assert score_documents(make_documents(spark, []), VOCABULARY).isEmpty()


def test_query_matches_reference_counts_and_training_improves_held_out_score(
    spark, data_dir
):
    docs = read_corpus_table(spark, data_dir, "documents")
    actual = values(queries.document_likelihoods(spark, data_dir))
    assert_base_results_match(actual, values(docs, "doc_id", "text"))
    vocabulary = PieceVocabulary.from_sentencepiece(
        queries.get_vocabulary_path("piece_bpe_32k.model")
    )
    untrained_df = score_documents(
        docs, vocabulary, training=TrainingConfig(rounds=0)
    ).filter("held_out")
    assert (
        sum(row[-1] for row in actual if row[1])
        > 0.9 * values(untrained_df, "sum(score)")[0]
    )

"""Tests for the quality rules against a pure-Python reference and held-out labels."""

import random
import re
from collections import Counter

import pytest

from tests.building import values
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
)
from tillstar.llm import queries
from tillstar.llm.quality_rules import QualityRule, drop_low_quality, evaluate_quality
from tillstar.llm.tables import read_corpus_table

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices("ab#  \n", k=8 * n))) for n in range(60)
    ]
    evaluated_df = evaluate_quality(
        make_documents(spark, rows, "words", "n_words", "KEPT", "fields", "a.b")
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert sort_rows(values(evaluated_df, "doc_id", *BASE_COUNTS)) == sort_rows(
        expected
    )
    assert set(values(evaluated_df, "words", "fields")) == {
        ("words", "fields"),
        (None, None),
    }


def test_each_defect_fails_only_its_own_rule(spark):
    # Synthetic, deliberately corrupted text.
    words = generate_prose(1, 120).split()
    lines = [" ".join(words[i : i + 10]) for i in range(0, 120, 10)]
    texts_by_rule = {
        "too_short": "the end of it",
        "repeated_passages": " ".join(words + words[:30]),
        "word_length": " ".join(word * 3 if len(word) > 3 else word for word in words),
        "symbols": " | ".join(words),
        "few_letters": " ".join(f"{word} {10**8 + n}" for n, word in enumerate(words)),
        "shouting": " ".join(word.upper() if len(word) > 3 else word for word in words),
        "few_stop_words": " ".join(word for word in words if len(word) > 4),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "repeated_lines": "\nmenu\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    evaluated_df = evaluate_quality(
        make_documents(spark, enumerate([*texts_by_rule.values(), "\n".join(lines)]))
    )
    expected = [*(([rule_name], False) for rule_name in texts_by_rule), ([], True)]
    assert values(evaluated_df, "broken_rules", "kept") == expected


def test_detects_consecutive_repeated_words_in_minimum_length_text(spark):
    # Synthetic, deliberately corrupted text.
    texts = [
        "we we went went to to the the sea sea",
        "she said that that was all he had had today",
    ]
    evaluated_df = evaluate_quality(make_documents(spark, enumerate(texts)))
    assert values(evaluated_df, "broken_rules") == [["stuttering"], []]


def test_ratio_threshold_is_inclusive_and_unknown_counts_raise(spark):
    docs_df = make_documents(
        spark, [(n, "w " * (100 - n) + "# " * n) for n in (29, 30)], "kept"
    )
    rules = [QualityRule("symbols", "n_symbols", per="n_words", at_most=0.29)]
    assert values(drop_low_quality(docs_df, rules), "doc_id", "kept") == [(29, "kept")]
    assert drop_low_quality(docs_df, [], stop_words=[]).count() == 2
    with pytest.raises(ValueError, match="no such counts"):
        evaluate_quality(docs_df, [QualityRule("typo", "n_wrds", at_least=1)])


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents(spark, [])).isEmpty()


def test_query_matches_labels_without_python_udfs_or_shuffle(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(verdicts_df))
    texts = dict(
        values(read_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    labels = dict(
        values(read_corpus_table(spark, data_dir, "labels"), "doc_id", "quality")
    )
    label_matches = []
    for doc_id, *counts, base_failed, is_kept, _ in values(verdicts_df):
        assert tuple(counts) == reference_counts(texts[doc_id])
        assert base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (base_failed and is_kept)
        if doc_id in labels and not base_failed:
            label_matches.append(is_kept == labels[doc_id])
    assert sum(label_matches) >= 0.99 * len(label_matches)

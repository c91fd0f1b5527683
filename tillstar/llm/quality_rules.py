"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

Evaluation needs no shuffle and runs entirely in the JVM, so it costs one scan at any scale.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal
from tillstar.llm.expressions import (
    let,
    regex_find_all,
    named_struct,
    with_struct_fields,
)


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count, or on its ratio to the count named by ``per``.

    A ratio is checked only when ``per`` is at least ``judged_from``, as small samples are unreliable.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    judged_from: int = 1

    @property
    def is_broken(self) -> str:
        """SQL predicate over ``counts`` for a violation. Decimal literals keep comparisons exact."""
        numerator = f"counts.{self.count}"
        denominator = f"counts.{self.per}" if self.per else "1"
        bounds = (("<", self.at_least), (">", self.at_most))
        conditions = [
            f"{numerator} {op} {bound}BD * {denominator}"
            for op, bound in bounds
            if bound is not None
        ]
        return f"{denominator} >= {self.judged_from} AND ({' OR '.join(conditions) or 'false'})"


# Rules that apply regardless of content type or language.
BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.2),
)

PROSE_RULES = (
    *BASE_RULES,
    QualityRule(
        "word_length",
        "word_chars",
        per="n_words",
        at_least=3,
        at_most=12,
        judged_from=20,
    ),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule(
        "few_letters", "n_letters", per="word_chars", at_least=0.5, judged_from=300
    ),
    QualityRule("shouting", "n_capitals", per="n_letters", at_most=0.4, judged_from=60),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", at_least=0.05, judged_from=50
    ),
    QualityRule("stuttering", "n_stutters", per="n_words", at_most=0.3, judged_from=10),
    QualityRule(
        "repeated_lines", "n_dup_lines", per="n_lines", at_most=0.3, judged_from=10
    ),
    QualityRule(
        "bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9, judged_from=5
    ),
    QualityRule(
        "cut_off_lines", "n_cut_off_lines", per="n_lines", at_most=0.3, judged_from=5
    ),
)

# The most common function words in English, French, German and Spanish, two lines per language.
STOP_WORDS = frozenset("""
    the of and to a in is that it for on was with as be this by are at from or an not have has
    but they you we he she
    de la le et les des en un du que une pour est qui dans par au sur pas avec ce il elle ne se
    plus ou son sont
    der die und in den von zu das mit sich des für auf im ist nicht dem ein eine als auch es an
    er sie aus bei
    de la que el en y los se del las por un con no una su es para al lo como más pero sus le ya
    o este
    """.split())

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NGRAM_SIZE = 5


def _zip_with_offset(array_sql: str, offset: int, combine_sql: str) -> str:
    """Build SQL that combines each element ``a`` with the element ``b`` ``offset`` positions later."""
    length = f"greatest(size({array_sql}) - {offset}, 0)"
    slices = (
        f"slice({array_sql}, 1, {length}), slice({array_sql}, {offset + 1}, {length})"
    )
    return f"zip_with({slices}, (a, b) -> {combine_sql})"


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the ``words`` covered by a 5-gram that occurs more than once.

    Each 4-gram is first packed into a long (hash in the high bits, position in the low bits), which
    is cheap to sort. Only 5-grams whose prefix hashes match are then compared by content, so the
    count is exact.
    """
    position_mask = 2**31 - 1
    matching_pair = "IF(shiftright(a ^ b, 31) = 0, array(a, b), array())"
    ngram = named_struct(
        {"content": f"array_join(slice(words, at + 1, {_NGRAM_SIZE}), ' ')", "at": "at"}
    )
    is_duplicate = (
        "w.content IN (get(windows, i - 1).content, get(windows, i + 1).content)"
    )
    candidates = let(
        {
            "twos": _zip_with_offset("codes", 1, "shiftleft(a, 1) ^ b"),
            "fours": _zip_with_offset("twos", 2, "shiftleft(a, 2) ^ b"),
            "keys": f"sort_array(transform(fours, (code, at) -> code & {~position_mask}L | at))",
        },
        f"array_distinct(flatten({_zip_with_offset('keys', 1, matching_pair)}))",
    )
    bindings = {
        "starts": f"transform({candidates}, key -> INT(key & {position_mask}))",
        "windows": f"sort_array(transform(starts, at -> {ngram}))",
        "repeats": f"sort_array(filter(windows, (w, i) -> {is_duplicate}).at)",
        "covered": f"transform(repeats, (at, i) -> least(get(repeats, i + 1) - at, {_NGRAM_SIZE}))",
    }
    return let(bindings, "aggregate(covered, 0, (total, stretch) -> total + stretch)")


def _count_expressions(stop_words: Collection[str]) -> dict[str, str]:
    """Return the counts available to rules, as SQL over ``body``, ``words``, ``codes`` and ``lines``."""

    def count_chars(pattern: str) -> str:
        return f"regexp_count(body, {literal(pattern)})"

    def count_lines(pattern: str) -> str:
        return f"size(filter(lines, line -> line RLIKE {literal(pattern)}))"

    case_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    stop_word_hashes = (
        ", ".join(f"xxhash64({literal(word)})" for word in case_variants) or "NULL"
    )
    word_chars = "length(array_join(words, ''))"
    return {
        "n_words": "size(words)",
        "word_chars": word_chars,
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_letters": f"{word_chars} - " + count_chars(r"[^a-z\x20\p{L}\p{M}\x09-\x0D]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_stop_words": f"size(filter(codes, code -> code IN ({stop_word_hashes})))",
        "n_stutters": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_repeat_words": _repeated_word_count_sql(),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": count_lines(r"^\s*[-*•‣◦]\s"),
        "n_cut_off_lines": count_lines(r"(?:\.\.\.|…)\s*$"),
    }


def _compile_rules(rules: Sequence[QualityRule], stop_words: Collection[str]) -> str:
    """Compile the rules into one SQL expression over ``text``: a struct of all counts and the result."""
    counts = _count_expressions(stop_words)
    unknown = {name for rule in rules for name in (rule.count, rule.per)} - {
        None,
        *counts,
    }
    if unknown:
        raise ValueError(f"no such counts: {sorted(unknown)}; there are {list(counts)}")
    violations = [f"IF({rule.is_broken}, {literal(rule.name)}, NULL)" for rule in rules]
    bindings = {
        "body": "coalesce(text, '')",
        "words": regex_find_all("body", _WORD_PATTERN),
        "codes": "transform(words, word -> xxhash64(word))",
        "lines": f"filter(split(body, '\\n'), line -> line RLIKE {literal(_WORD_PATTERN)})",
        "counts": named_struct(
            {name: f"BIGINT({sql})" for name, sql in counts.items()}
        ),
        "broken": f"array_compact(array({', '.join(violations) or 'STRING(NULL)'}))",
    }
    result_fields = {"broken_rules": "broken", "kept": "size(broken) = 0"}
    return let(
        bindings,
        named_struct({name: f"counts.{name}" for name in counts} | result_fields),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add all counts, the violated rule names (``broken_rules``) and a ``kept`` flag to each row.

    Words are split on ASCII whitespace, and blank lines are ignored. A null or empty text has all
    counts zero and fails ``too_short``. Long texts are not truncated. Rows are evaluated
    independently, so duplicates are preserved and empty input gives empty output. Other columns
    pass through, including nulls, but output columns overwrite existing ones of the same name.
    Pass custom ``stop_words`` for languages other than the four in ``STOP_WORDS``.
    """
    return with_struct_fields(docs, _compile_rules(rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    return docs.filter(f"{_compile_rules(rules, stop_words)}.kept")

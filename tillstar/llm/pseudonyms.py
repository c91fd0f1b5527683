"""Format-preserving pseudonymisation of PII (numbers, dates, addresses) using built-in functions.

A value that passes its format's validation is parsed into a list of symbols, each with its own
range. A keyed Feistel network permutes the list within those ranges, and the result is rendered in
the original layout with recomputed check digits. A pseudonym is therefore a valid value of the same
kind, and the mapping is deterministic across documents, collision-free and reversible with the key.
No lookup table or shuffle is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.literals import literal
from tillstar.llm.expressions import (
    interleave,
    let,
    regex_find_all,
    named_struct,
    with_struct_fields,
)

FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class PiiFormat:
    """One textual format of a PII type. All fields except ``kind`` and ``pattern`` are SQL.

    The expressions can reference the matched ``value`` and its ``digits``. ``span`` gives the
    inclusive range of symbol ``n`` at index ``i``, and ``written`` renders the ``permuted`` symbols.
    """

    kind: str
    pattern: str
    is_valid: str
    symbols: str
    written: str
    span: str = "array(0, 9)"


def _extract_numbers(pattern: str) -> str:
    return f"transform({regex_find_all('value', pattern)}, number -> INT(number))"


def _replace_digits(digits: str) -> str:
    """Build SQL that replaces the digits of ``value`` and preserves all other characters."""
    return interleave("split(value, '[0-9]')", f"CAST({digits} AS ARRAY<STRING>)")


def _luhn_remainder(digits: str) -> str:
    weighted = f"transform(reverse({digits}), (d, i) -> IF(i % 2 = 0, d, 2 * d - IF(d > 4, 9, 0)))"
    return f"aggregate({weighted}, 0, (total, d) -> total + d) % 10"


def _iban_remainder(iban: str) -> str:
    characters = regex_find_all(f"substr({iban}, 5) || left({iban}, 4)", "[0-9A-Z]")
    step = "(rest * IF(c > '9', 100, 10) + INT(conv(c, 36, 10))) % 97"
    return f"aggregate({characters}, 0, (rest, c) -> {step})"


_END_BOUNDARY = "(?![0-9A-Za-z])"

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    27: "FR|GR|IT",
    28: "HU|PL",
}

EMAIL = PiiFormat(
    "email",
    r"(?<![\w.%+-])[\w.%+-]++@(?:[0-9A-Za-z-]++\.){1,8}[A-Za-z]{2,}+" + _END_BOUNDARY,
    is_valid="true",
    # Permute all letters and digits outside the top-level domain. Letter case is preserved.
    symbols="transform({}, c -> ascii(c))".format(
        regex_find_all("lower(regexp_replace(value, '[.][A-Za-z]+$', ''))", "[0-9a-z]")
    ),
    span="IF(n < ascii('a'), array(ascii('0'), ascii('9')), array(ascii('a'), ascii('z')))",
    written=interleave(
        "split(value, '[0-9A-Za-z]')",
        f"zip_with({regex_find_all('value', '[0-9A-Za-z]')}, permuted,"
        " (c, n) -> coalesce(IF(c = lower(c), chr(n), upper(chr(n))), c))",
    ),
)

PAYMENT_CARD = PiiFormat(
    "card",
    # Exclude timestamps (leading 1) and barcodes or ISBNs (under 16 digits, leading 7 to 9).
    r"(?<!\d\.)(?:[2-9]\d{3}(?:\d{12,15}|(?:[ -]\d{4}){3})"
    r"|[2-6]\d{3}(?:\d{9,11}|[ -]\d{6}[ -]\d{4,5}))" + _END_BOUNDARY,
    is_valid=f"{_luhn_remainder('digits')} = 0",
    # Preserve the first digit, which identifies the card network.
    symbols="slice(digits, 2, size(digits) - 2)",
    written=let(
        {
            "body": "slice(digits, 1, 1) || permuted",
            "check_digit": f"(10 - {_luhn_remainder('body || array(0)')}) % 10",
        },
        _replace_digits("body || array(check_digit)"),
    ),
)

BANK_ACCOUNT = PiiFormat(
    "iban",
    "|".join(
        rf"(?:{countries})\d\d(?: ?[0-9A-Z]){{{length - 4}}}{_END_BOUNDARY}"
        for length, countries in _IBAN_COUNTRIES.items()
    ),
    is_valid=f"{_iban_remainder('value')} = 1 AND substr(value, 3, 2) BETWEEN '02' AND '98'",
    symbols="slice(digits, 3, size(digits))",
    written=let(
        {"unchecked": _replace_digits("array(0, 0) || permuted")},
        f"overlay(unchecked, lpad(STRING(98 - {_iban_remainder('unchecked')}), 2, '0'), 3)",
    ),
)

SOCIAL_SECURITY_NUMBER = PiiFormat(
    "ssn",
    r"\d{3}-\d\d-\d{4}" + _END_BOUNDARY,
    is_valid="NOT value RLIKE '^(000|666|9)|-00-|-0000'",
    symbols=_extract_numbers("[0-9]+"),
    span="array(IF(n < 666, array(1, 665), array(667, 899)), array(1, 99), array(1, 9999))[i]",
    written="format_string('%03d-%02d-%04d', permuted[0], permuted[1], permuted[2])",
)

NORTH_AMERICAN_PHONE = PiiFormat(
    "phone",
    r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10})"
    + _END_BOUNDARY,
    is_valid="true",
    symbols="slice(digits, -10, 10)",
    # Valid area codes and exchanges start with 2 to 9; keep their pseudonyms in that range.
    span="IF(i IN (0, 3), IF(n < 2, array(0, 1), array(2, 9)), array(0, 9))",
    written=_replace_digits("slice(digits, 1, size(digits) - 10) || permuted"),
)

INTERNATIONAL_PHONE = PiiFormat(
    "phone",
    r"\+[2-9](?:[ .()-]{0,2}\d){7,14}" + _END_BOUNDARY,
    is_valid="true",
    # Preserve the first two digits, which identify the country or its region.
    symbols="slice(digits, 3, size(digits))",
    written=_replace_digits("slice(digits, 1, 2) || permuted"),
)

IP_ADDRESS = PiiFormat(
    "ip",
    r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)" + _END_BOUNDARY,
    is_valid=f"array_max({_extract_numbers('[0-9]+')}) < 256 AND NOT value RLIKE '(^|[.])0[0-9]'",
    symbols=_extract_numbers("[0-9]+"),
    span="array(array(0, 9), array(10, 99), array(100, 255))[length(STRING(n)) - 1]",
    written="array_join(CAST(permuted AS ARRAY<STRING>), '.')",
)


def make_date_format(datetime_pattern: str, regex: str) -> PiiFormat:
    """Build the format for a Spark datetime pattern, covering 1904 to 2099 (49 cycles of 1,461 days).

    Days 1 to 12, which could be parsed as a month, are permuted separately from later days. A
    pseudonym thus matches the same patterns as the original, and a date maps identically in all of them.
    """
    parsed_date = f"try_to_date(value, {literal(datetime_pattern)})"
    epoch = "DATE'1904-01-01'"
    elapsed_days = f"datediff({parsed_date}, {epoch})"
    candidate_days = let(
        {"is_late": f"day({parsed_date}) > 12"},
        f"filter(sequence(0, 1460), d -> (day(date_add({epoch}, d)) > 12) = is_late)",
    )
    day_position = f"array_position({candidate_days}, {elapsed_days} % 1461)"
    new_date = f"date_add({epoch}, permuted[0] * 1461 + element_at({candidate_days}, permuted[1]))"
    return PiiFormat(
        "date",
        regex,
        is_valid=f"year({parsed_date}) BETWEEN 1904 AND 2099",
        symbols=f"CAST(array({elapsed_days} DIV 1461, {day_position}) AS ARRAY<INT>)",
        span=f"IF(i = 0, array(0, 48), array(1, IF(day({parsed_date}) > 12, 1461 - 48 * 12, 48 * 12)))",
        written=f"date_format({new_date}, {literal(datetime_pattern)})",
    )


_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# If several formats match a value, the first takes precedence.
PII_FORMATS = (
    EMAIL,
    PAYMENT_CARD,
    BANK_ACCOUNT,
    SOCIAL_SECURITY_NUMBER,
    NORTH_AMERICAN_PHONE,
    INTERNATIONAL_PHONE,
    IP_ADDRESS,
    make_date_format("yyyy-MM-dd", rf"\d{{4}}-\d\d-\d\d(?:(?=T\d)|{_END_BOUNDARY})"),
    make_date_format("dd.MM.yyyy", r"\d\d\.\d\d\.\d{4}" + _END_BOUNDARY),
    make_date_format("MM/dd/yyyy", r"\d\d/\d\d/\d{4}" + _END_BOUNDARY),
    make_date_format("dd/MM/yyyy", r"\d\d/\d\d/\d{4}" + _END_BOUNDARY),
    make_date_format(
        "d MMMM yyyy", rf"[1-9]\d? {_MONTH_PATTERN} \d{{4}}{_END_BOUNDARY}"
    ),
    make_date_format(
        "MMMM d, yyyy", rf"{_MONTH_PATTERN} [1-9]\d?, \d{{4}}{_END_BOUNDARY}"
    ),
)


def _feistel_sql(key_digest: str, backwards: bool) -> str:
    """Build SQL that permutes ``found.symbols``, using even and odd indices as the Feistel halves.

    Each round shifts every symbol of one half, modulo its range, by a keyed hash of the other half.
    """
    rounds = (
        f"sequence({FEISTEL_ROUNDS - 1}, 0)"
        if backwards
        else f"sequence(0, {FEISTEL_ROUNDS - 1})"
    )
    other_half = "CAST(filter(state, (n, i) -> i % 2 != step % 2) AS ARRAY<STRING>)"
    tweak = "found.kind, STRING(size(state)), STRING(step)"
    seed = f"concat_ws(',', '{key_digest}', {tweak}, {other_half})"
    shift = "BIGINT(conv(left(sha2(seed || STRING(i), 256), 15), 16, 10))"
    low = "found.spans[i][0]"
    high = "found.spans[i][1]"
    shifted = f"INT({low} + pmod(n - {low} {'-' if backwards else '+'} {shift}, {high} - {low} + 1))"
    next_state = let(
        {"seed": f"sha2({seed}, 256)"},
        f"transform(state, (n, i) -> IF(i % 2 = step % 2, {shifted}, n))",
    )
    return f"aggregate({rounds}, found.symbols, (state, step) -> {next_state})"


def _replacement_sql(formats: Sequence[PiiFormat], permutation_sql: str) -> str:
    """Build SQL for the ``kind`` and new ``text`` of a matched ``value``; invalid values are unchanged."""
    parse_cases, render_cases = [], []
    for index, fmt in enumerate(formats):
        fields = {
            "format": str(index),
            "kind": literal(fmt.kind),
            "symbols": "symbols",
            "spans": f"transform(symbols, (n, i) -> {fmt.span})",
        }
        condition = f"value RLIKE {literal(f'^(?:{fmt.pattern})$')} AND {fmt.is_valid}"
        parse_cases.append(
            f"WHEN {condition} THEN {let({'symbols': fmt.symbols}, named_struct(fields))}"
        )
        render_cases.append(f"WHEN {index} THEN {fmt.written}")
    rendered = let(
        {"permuted": permutation_sql}, f"CASE found.format {' '.join(render_cases)} END"
    )
    return let(
        {
            "digits": _extract_numbers("[0-9]"),
            "found": f"CASE {' '.join(parse_cases)} END",
        },
        named_struct(
            {"kind": "found.kind", "text": f"IF(found IS NULL, value, {rendered})"}
        ),
    )


def _rewrite_text_sql(key: str, formats: Sequence[PiiFormat], backwards: bool) -> str:
    if not key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    permutation_sql = _feistel_sql(hashlib.sha256(key.encode()).hexdigest(), backwards)
    alternatives = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    pattern = f"(?<![0-9A-Za-z])(?:{alternatives})"
    rewritten = interleave(f"split(text, {literal(pattern)})", "replacements.text")
    return let(
        {
            "candidates": regex_find_all("coalesce(text, '')", pattern),
            "replacements": f"transform(candidates, value -> {_replacement_sql(formats, permutation_sql)})",
            "kinds": "array_compact(replacements.kind)",
        },
        named_struct(
            {
                "text": f"IF(size(kinds) = 0, text, {rewritten})",
                "replaced_kinds": "kinds",
            }
        ),
    )


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace valid PII values in ``text`` and list their kinds, in order, in ``replaced_kinds``.

    Matches that fail validation and all other characters are unchanged. Null and empty texts are
    returned as is, with no kinds. Long texts are not truncated. Rows are processed independently,
    so duplicates are preserved and empty input gives empty output. Other columns pass through,
    including nulls, but an existing ``replaced_kinds`` column is overwritten.

    A digest of ``key`` is embedded in the query plan and is enough to recover the original values.
    Treat query plans and event logs as being as sensitive as the key.
    """
    return with_struct_fields(docs, _rewrite_text_sql(key, formats, backwards=False))


def pseudonymised_text(key: str, formats: Sequence[PiiFormat] = PII_FORMATS) -> Column:
    """Return the ``text`` output of ``pseudonymise`` as a column expression."""
    return F.expr(_rewrite_text_sql(key, formats, backwards=False))["text"]


def depseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and formats."""
    return with_struct_fields(docs, _rewrite_text_sql(key, formats, backwards=True))

"""String expressions for formatting business IDs and display text."""

from __future__ import annotations

from tillstar.functions.literals import literal

# Business ID prefix and minimum digit count for each entity type.
ID_FORMATS = {
    "customer": ("CUST", 6),
    "product": ("PROD", 6),
    "supplier": ("SUPP", 4),
    "store": ("STORE", 4),
    "web_shop": ("ECOM", 4),
    "transaction": ("TXN", 8),
}


def zero_pad(number: str, width: int) -> str:
    """Zero-pad an integer without truncating. A minus sign comes first and counts toward width."""
    text = f"CAST({number} AS STRING)"
    zeros = f"repeat('0', {width} - length({text}))"
    return f"concat(IF({number} < 0, '-', ''), {zeros}, trim(LEADING '-' FROM {text}))"


def format_business_id(entity_type: str, number: str, day: str | None = None) -> str:
    """Format a number as a business ID. Pass ``day`` for sequences that reset daily."""
    prefix, width = ID_FORMATS[entity_type]
    date_part = f"date_format({day}, 'yyyyMMdd')" if day else "''"
    return f"concat({literal(prefix)}, {date_part}, {zero_pad(number, width)})"


def title_case(text: str) -> str:
    """Title-case each run of letters, unlike ``initcap``, which splits only on spaces."""
    run_pattern = literal(r"\p{L}+|\P{L}+")
    letter_pattern = literal(r"^\p{L}")
    capitalised = (
        "upper(left(run, 1)) || substr(lower(run), length(lower(left(run, 1))) + 1)"
    )
    return (
        f"array_join(transform(regexp_extract_all({text}, {run_pattern}, 0), "
        f"run -> IF(run RLIKE {letter_pattern}, {capitalised}, run)), '')"
    )


def first_word(text: str) -> str:
    """Extract the first whitespace-delimited token, or an empty string if there is none."""
    word_pattern = literal(r"(?U)\S+")
    return f"regexp_extract({text}, {word_pattern}, 0)"

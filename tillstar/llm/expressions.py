"""SQL expression helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.literals import literal

# Document text as passed to Python workers: never null, with invalid UTF-8 replaced by U+FFFD.
TEXT_OR_EMPTY = "make_valid_utf8(coalesce(text, ''))"

# Content hash that distinguishes documents whose ids are null or duplicated.
TEXT_FINGERPRINT = "unhex(substr(sha2(coalesce(text, ''), 256), 1, 32))"


def let(bindings: Mapping[str, str], body: str) -> str:
    """Evaluate each binding once, in order, and expose it by name to later bindings and ``body``.

    Spark may inline a regular alias into a lambda and re-evaluate it for every array element. Each
    binding doubles Spark's per-row type checks, so combine large numbers of values into one struct.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def named_struct(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def regex_find_all(text: str, pattern: str) -> str:
    """Build SQL that extracts all leftmost, non-overlapping matches of a pattern."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def interleave(segments: str, separators: str) -> str:
    """Build SQL that joins two string arrays alternately; ``segments`` has one extra element."""
    return f"array_join(zip_with({segments}, {separators}, (gap, fill) -> concat_ws('', gap, fill)), '')"


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_sql: str) -> DataFrame:
    """Add the fields of a struct expression as columns, overwriting columns of the same name.

    The struct is evaluated once per row. It is wrapped in a single-row generator because Spark
    would inline a plain expression into every downstream filter on one of its fields.
    """
    struct_col = unique_column_name(df, "fields")
    df = df.selectExpr("*", f"explode_outer(array({struct_sql})) AS {struct_col}")
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )

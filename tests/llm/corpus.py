"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Edge cases for tokenisers, regular expressions and offset calculations.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\x0b\x0c",
    "one",
    "a  b   c \n\n d\u00a0 e\u2003 f\u0085 g \u3000\n h ",
    "it's we'll 'll'd I'VE x's.y, z,. 3.14,15",
    "naïve ÉTÉ Straße İstanbul 数据 管道。 🙂🙂 e\u0301 \x00 \x1c \x1f \\ ${x} '",
]


def table(spark: SparkSession, ddl: str, rows) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def make_documents(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows.

    Each extra column contains its own name, or null where ``doc_id`` is null.
    """
    extra_exprs = (
        f"IF(doc_id IS NULL, NULL, '{name}') AS `{name}`" for name in extra_columns
    )
    return table(spark, "doc_id BIGINT, text STRING", rows).selectExpr(
        "*", *extra_exprs
    )


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ta ren os mi kel ur dan pi lo ves ché ban".split()
    words = [
        (
            rng.choice(["the", "of", "and", "to", "in", "is"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows with edge-case and very long texts, a null id, a shared id and duplicates."""
    duplicate_row = (50, generate_prose(50, 40))
    long_row = (51, generate_prose(51, long_text_words))
    same_id_rows = [(52, generate_prose(52, 30)), (52, generate_prose(53, 30))]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        long_row,
        *same_id_rows,
        duplicate_row,
        long_row,
        (None, generate_prose(54, 30)),
    ]


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

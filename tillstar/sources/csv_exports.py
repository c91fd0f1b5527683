"""Readers for the CSV sales exports of the three source systems.

The landing directory contains one directory per source system, at any depth. An export is a single
file or, if it was written in parallel, a directory of part files whose names sort in line order:

    source_system=POS/pos_0001.csv
    source_system=ERP/file_name=erp_0001.csv/part-00000
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import literal
from tillstar.operators.relational import aggregate
from tillstar.schema import SALES, SALES_FEED
from tillstar.sources.tables import create_landing_reader

# The fields of a sales line item, and the fields each source system exports, in file order.
LINE_FIELDS = (
    "transaction_id",
    "transaction_date",
    "time_key",
    "customer_id",
    "product_id",
    "store_id",
    "quantity",
    "unit_price",
    "net_revenue",
    "gross_profit",
    "discount_pct",
    "discount_amount",
    "return_quantity",
)
SOURCE_LAYOUTS = {
    "POS": LINE_FIELDS,
    "ERP": LINE_FIELDS[:10],
    "E-commerce": ("note", *LINE_FIELDS[:12]),
}

_FIELD_TYPES = {name: SALES_FEED.field(name).type for name in LINE_FIELDS} | {
    "note": "string"
}

RECORD_DDL = ", ".join(
    [
        "file_name string, source_system string, status string",
        *(f"{name} {sql_type}" for name, sql_type in _FIELD_TYPES.items()),
        "raw_line string",
    ]
)

# A field is either quoted, with inner quotes doubled, or ends at the next comma. Spark's CSV parser
# is unsuitable: a single line with too many fields fails the whole read, in any parse mode.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"\G({_QUOTED_FIELD_PATTERN}|[^,]*+),"

# Amounts are validated with a regex before casting, because Spark also parses '4d' as a double.
_AMOUNT_COLUMNS = [
    name for name, sql_type in _FIELD_TYPES.items() if sql_type == "double"
]
_AMOUNT_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_INTEGER_COLUMNS = [
    name for name, sql_type in _FIELD_TYPES.items() if sql_type == "bigint"
]


def _url_decode(expr: str) -> str:
    return f"IF(contains({expr}, '%'), try_url_decode(replace({expr}, '+', '%2B')), {expr})"


def _extract_partition_value(column: str) -> str:
    """Return SQL for the value in the path's ``<column>=<value>`` directory, or null if absent."""
    path = "_metadata.file_path"
    delimiter = f"'/{column}='"
    value = f"substring_index(substring_index({path}, {delimiter}, -1), '/', 1)"
    return f"IF(contains({path}, {delimiter}), {value}, NULL)"


def _extract_record_lines(text_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Filter a text scan to its data lines and add each line's file name and source system."""
    is_record = " OR ".join(
        f"(source_system = {literal(source)} AND line != {literal(','.join(fields))})"
        for source, fields in SOURCE_LAYOUTS.items()
    )
    lines_df = text_df.selectExpr(
        f"{_extract_partition_value('source_system')} AS source_system",
        f"{_extract_partition_value('file_name')} AS parts_of",
        "_metadata.file_name AS part",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        *extra_exprs,
    ).filter(f"line != '' AND ({is_record})")
    # Paths are URI-encoded, and partition values were also escaped on write, so decode those twice.
    file_name = f"""CASE WHEN parts_of IS NULL THEN {_url_decode("part")}
                         WHEN parts_of = '__HIVE_DEFAULT_PARTITION__' THEN ''
                         ELSE {_url_decode(_url_decode("parts_of"))} END"""
    return lines_df.selectExpr("*", f"{file_name} AS file_name")


def _case_by_source_system(values: Mapping[str, int]) -> str:
    cases = " ".join(
        f"WHEN {literal(source)} THEN {value}" for source, value in values.items()
    )
    return f"CASE source_system {cases} END"


def _extract_field(name: str) -> str:
    """Return SQL for a field's unquoted value, or null if it is empty or the source omits it."""
    positions = {
        source: names.index(name)
        for source, names in SOURCE_LAYOUTS.items()
        if name in names
    }
    field = f"get(fields, {_case_by_source_system(positions)})"
    is_quoted = f"""startswith({field}, '"') AND {field} RLIKE {literal(f"^{_QUOTED_FIELD_PATTERN}$")}"""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"nullif(IF({is_quoted}, {unquoted}, {field}), '')"


def _parse_records(lines_df: DataFrame, *extra_exprs: str) -> DataFrame:
    malformed_conditions = [
        f"size(fields) != {_case_by_source_system({source: len(names) for source, names in SOURCE_LAYOUTS.items()})}",
        *(f"{name} NOT RLIKE {literal(_AMOUNT_PATTERN)}" for name in _AMOUNT_COLUMNS),
        *(
            f"{name} IS NOT NULL AND try_cast({name} AS bigint) IS NULL"
            for name in _INTEGER_COLUMNS
        ),
    ]
    fields_expr = f"regexp_extract_all(line || ',', {literal(_FIELD_PATTERN)})"
    return (
        # The single-row explode stops a pushed-down filter from re-splitting the line per field.
        lines_df.selectExpr("*", f"explode_outer(array({fields_expr})) AS fields")
        .selectExpr(
            "*", *(f"{_extract_field(name)} AS {name}" for name in _FIELD_TYPES)
        )
        .selectExpr("*", f"({' OR '.join(malformed_conditions)}) IS NOT TRUE AS is_ok")
        .selectExpr(
            "file_name",
            "source_system",
            "IF(is_ok, 'ok', 'malformed') AS status",
            *(
                f"IF(is_ok, try_cast({name} AS {sql_type}), NULL) AS {name}"
                for name, sql_type in _FIELD_TYPES.items()
            ),
            "IF(is_ok, NULL, line) AS raw_line",
            *extra_exprs,
        )
    )


def read_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all exports into one record per line, parsed with each source system's layout.

    Only a line feed ends a line; a carriage return is data, unless it is the line's last character.
    Empty lines, headers and unknown source systems are skipped. A line with the wrong field count
    or an unparseable number does not fail the read: it is returned with status 'malformed' and its
    text in ``raw_line``. ``arrival_seq`` orders records by file name and then by position in the
    file, even when a large file is split across tasks.
    """
    text_df = spark.read.option("recursiveFileLookup", "true").text(
        landing_dir, lineSep="\n"
    )
    lines_df = _extract_record_lines(
        text_df,
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
    )
    return _parse_records(
        lines_df, "struct(file_name, part, block, position) AS arrival_seq"
    )


def stream_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the same records as ``read_exports``, without ``arrival_seq``, as files arrive."""
    return _parse_records(
        _extract_record_lines(
            create_landing_reader(spark).text(landing_dir, lineSep="\n")
        )
    )


def as_sales_feed(records_df: DataFrame) -> DataFrame:
    """Return well-formed records in a common schema, using table defaults for omitted fields."""
    columns = []
    for name in LINE_FIELDS:
        sources_without_field = [
            literal(source)
            for source, fields in SOURCE_LAYOUTS.items()
            if name not in fields
        ]
        if sources_without_field:
            default = literal(SALES.field(name).default)
            value = f"IF(source_system IN ({', '.join(sources_without_field)}), {default}, {name})"
            columns.append(f"{value} AS {name}")
        else:
            columns.append(name)
    return records_df.filter("status = 'ok'").selectExpr(
        "arrival_seq", *columns, "source_system", "file_name"
    )


def consolidate_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate to the earliest record per transaction and product; count copies and sources."""
    output_columns = [*LINE_FIELDS, "source_system", "file_name"]
    value_columns = [name for name in output_columns if name not in SALES_FEED.key]
    source_count_expr = " + ".join(
        f"max(bigint(source_system = {literal(source)}))" for source in SOURCE_LAYOUTS
    )
    deduplicated_df = aggregate(
        as_sales_feed(records_df),
        SALES_FEED.key,
        f"min_by(struct({', '.join(value_columns)}), arrival_seq) AS earliest",
        "count(*) AS copies",
        f"{source_count_expr} AS source_count",
    )
    return deduplicated_df.selectExpr(
        *(
            f"earliest.{name}" if name in value_columns else name
            for name in output_columns
        ),
        "copies",
        "source_count",
    )

"""Format conversations as training text with a loss mask, and parse them back into turns.

Text containing one of the template's control strings could inject a fake turn. To prevent this,
roles and texts are escaped: a backslash is inserted after the first character of every control
string, and existing backslashes are doubled. Unescaping restores the original exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal, literal_list
from tillstar.llm.chat_layouts import LAYOUTS, Layouts, normalize_turns
from tillstar.llm.expressions import let, named_struct, with_struct_fields
from tillstar.operators.relational import aggregate


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    ``reserved`` lists additional strings that a tokenizer would treat as control tokens. The loss
    mask covers the text of turns whose role is in ``trained_roles``.
    """

    opening: str = "<|role|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = (self.opening, self.separator, self.closing)
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        # If markers can overlap, the end of a text plus a real marker could form a spurious marker.
        suffixes = [
            marker[start:] for marker in markers for start in range(len(marker))
        ]
        n_overlaps = sum(
            a.startswith(b) or b.startswith(a) for a in markers for b in suffixes
        )
        if n_overlaps > len(markers):
            raise ValueError(
                "the three markers must not overlap themselves or one another"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escaped(self, text: str) -> str:
        control_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        pattern = "|".join([r"\\", *control_patterns])
        replacement = r"$0\\"
        return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"

    @staticmethod
    def unescaped(text: str) -> str:
        pattern = r"(?s)\\(.)"
        return f"regexp_replace({text}, {literal(pattern)}, '$1')"


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = LAYOUTS,
    positions_per_part: int | None = None,
) -> DataFrame:
    """Build one training example per conversation in ``records`` (conv_id, position, record).

    Returns ``conv_id``, ``part``, the ``formatted`` text, ``loss_spans`` and ``n_unmapped``, the
    number of records that matched no layout and so produced no turn. Each span covers the text of
    one trained turn, from ``start`` to ``end`` in code points and from ``byte_start`` to
    ``byte_end`` in UTF-8 bytes.

    Records are ordered by ``position``, nulls last, with ties broken by role and text. Duplicate
    rows produce duplicate turns, rows with a null ``conv_id`` form one conversation, and empty
    input gives empty output. Empty texts are kept and long texts are not truncated. Other columns
    are ignored.

    Each example is a single value, so it must fit in one task's memory. For unbounded
    conversations, set ``positions_per_part``: each range of positions then becomes a separate
    example, and the parts are distributed across the cluster. Otherwise ``part`` is 0.
    """
    part_sql = f"position DIV {positions_per_part:d}" if positions_per_part else "0L"
    normalized = normalize_turns(
        records.select("conv_id", "position", "record"), layouts
    )
    partition_clause = "PARTITION BY conv_id, part"
    record_order = "position NULLS LAST, turns"
    turns = (
        normalized.selectExpr(
            "conv_id", f"{part_sql} AS part", "position", "layout", "turns"
        )
        .selectExpr(
            "*", f"row_number() OVER ({partition_clause} ORDER BY {record_order}) AS n"
        )
        .selectExpr("* EXCEPT (turns)", "posexplode_outer(turns) AS (place, turn)")
    )
    opening, separator, closing = map(literal, template.controls[:3])
    rendered = turns.selectExpr(
        "*",
        f"{opening} || {template.escaped('turn.role')} || {separator} AS header",
        f"{template.escaped('turn.text')} AS body",
    )
    cumulative_window = (
        f"OVER ({partition_clause} ORDER BY n, place ROWS UNBOUNDED PRECEDING)"
    )

    def body_end_sql(length_fn: str) -> str:
        closing_length = f"{length_fn}({closing})"
        return f"sum({length_fn}(header) + {length_fn}(body) + {closing_length}) {cumulative_window} - {closing_length}"

    with_offsets = rendered.selectExpr(
        "*",
        f"{body_end_sql('length')} AS char_end",
        f"{body_end_sql('octet_length')} AS byte_end",
    )
    span_fields = {
        "start": "char_end - length(body)",
        "end": "char_end",
        "byte_start": "byte_end - octet_length(body)",
        "byte_end": "byte_end",
    }
    turn_struct = named_struct(
        {"end": "char_end", "text": f"header || body || {closing}"}
    )
    is_trained = f"turn.role IN ({literal_list(template.trained_roles or [None])})"
    return aggregate(
        with_offsets,
        ["conv_id", "part"],
        f"array_join(sort_array(collect_list({turn_struct})).text, '') AS formatted",
        f"sort_array(collect_list(IF({is_trained}, {named_struct(span_fields)}, NULL))) AS loss_spans",
        "count_if(layout IS NULL) AS n_unmapped",
    )


def parse_formatted_chats(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the ``turns`` parsed from ``formatted``, and the unescaped ``loss_text``."""
    opening, separator, closing = (
        literal(re.escape(marker)) for marker in template.controls[:3]
    )
    turn_struct = let(
        {"halves": f"split(split(piece, {closing})[0], {separator})"},
        named_struct(
            {
                "role": template.unescaped("halves[0]"),
                "text": template.unescaped("halves[1]"),
            }
        ),
    )
    span_start = "INT(span.byte_start) + 1"
    span_length = "INT(span.byte_end - span.byte_start)"
    span_text = f"STRING(substr(encoded, {span_start}, {span_length}))"
    bindings = {
        "pieces": f"split(formatted, {opening})",
        "encoded": "BINARY(formatted)",
    }
    output_fields = {
        "turns": f"transform(slice(pieces, 2, size(pieces)), piece -> {turn_struct})",
        "loss_text": f"array_join(transform(loss_spans, span -> {template.unescaped(span_text)}), '')",
    }
    return with_struct_fields(examples, let(bindings, named_struct(output_fields)))

"""Normalise JSON chat records of different layouts to canonical turns using built-in functions.

A record's schema fingerprint is the hash of its nested field paths, such as ``messages[].role``.
The fingerprint selects a declarative mapping per row, so one table may mix any number of layouts.
Only paths used by at least one layout are hashed, so ids, scores and other extra fields have no
effect. A record that mixes fields from several layouts has no registered fingerprint and falls back
to the best-matching layout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal, literal_list
from tillstar.llm.expressions import let, named_struct, with_struct_fields


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for a single turn or, if ``each`` is set, an array of turns.

    The turn's text is the non-empty ``text`` fields joined by a blank line. Its role is ``role`` if
    set, otherwise the value of the ``role_from`` field mapped through ``role_names``. With
    ``each``, these fields are relative to the array's elements. Nested fields use dot notation. An
    optional turn is dropped if its text is empty.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_from: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)
    each: str | None = None
    optional: bool = False

    def _paths(self, fields: Iterable[str | None]) -> set[str]:
        return {
            f"{self.each}[].{name}" if self.each else name for name in fields if name
        }

    @property
    def paths(self) -> set[str]:
        return self._paths([*self.text, self.role_from])

    @property
    def required_paths(self) -> set[str]:
        return set() if self.optional else self._paths([self.text[0], self.role_from])

    def read_from(self, source: str) -> str:
        """Build SQL that extracts the turns from the variant expression ``source``."""

        def extract_field(name: str) -> str:
            return f"try_variant_get(item, {literal('$.' + name)}, 'STRING')"

        role = literal(self.role) if self.role else extract_field(self.role_from)
        if self.role_names:
            role_aliases = literal_list(
                name for pair in self.role_names.items() for name in pair
            )
            role = f"coalesce(try_element_at(map({role_aliases}), {role}), {role})"
        text_parts = ", ".join(map(extract_field, self.text))
        text = f"array_join(array_remove(array({text_parts}), ''), '\\n\\n')"
        items = f"array({source})"
        if self.each:
            items = f"try_variant_get({source}, {literal('$.' + self.each)}, 'ARRAY<VARIANT>')"
        turn = named_struct({"role": f"coalesce({role}, '')", "text": text})
        turns = f"transform({items}, item -> {turn})"
        return f"filter({turns}, turn -> turn.text != '')" if self.optional else turns


def _single_turn_layout(
    prompt_fields: tuple[str, ...], response_field: str
) -> tuple[TurnSpec, ...]:
    return (
        _SYSTEM_TURN,
        TurnSpec(prompt_fields, role="user"),
        TurnSpec((response_field,), role="assistant"),
    )


_SYSTEM_TURN = TurnSpec(("system",), role="system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

Layouts = Mapping[str, Sequence[TurnSpec]]

LAYOUTS: Layouts = {
    "turn": (TurnSpec(("text",), role_from="role"),),
    "message": (TurnSpec(("content",), role_from="role"),),
    "messages": (
        _SYSTEM_TURN,
        TurnSpec(("content",), role_from="role", each="messages"),
    ),
    "speakers": (
        _SYSTEM_TURN,
        TurnSpec(
            ("value",), role_from="from", role_names=_ROLE_ALIASES, each="conversations"
        ),
    ),
    "logged_call": (
        TurnSpec(("content",), role_from="role", each="request.messages"),
        TurnSpec(("response.message.content",), role="assistant"),
    ),
    "prompt_completion": _single_turn_layout(("prompt",), "completion"),
    "prompt_response": _single_turn_layout(("prompt",), "response"),
    "question_answer": _single_turn_layout(("question", "context"), "answer"),
    "instruction_output": _single_turn_layout(("instruction", "input"), "output"),
    "instruction_response": _single_turn_layout(("instruction", "context"), "response"),
}


def _required_paths(layout: Sequence[TurnSpec]) -> set[str]:
    return {path for spec in layout for path in spec.required_paths}


def _layout_fingerprints(layout: Sequence[TurnSpec]) -> Iterator[str]:
    """Yield the hash of a layout's required paths plus each subset of its optional paths."""
    required = _required_paths(layout)
    optional = {path for spec in layout for path in spec.paths} - required
    for subset_size in range(len(optional) + 1):
        for subset in combinations(optional, subset_size):
            yield hashlib.sha256(
                "\n".join(sorted([*required, *subset])).encode()
            ).hexdigest()


def _layouts_by_fingerprint(layouts: Layouts) -> dict[str, str]:
    layout_names: dict[str, str] = {}
    for name, layout in layouts.items():
        for fingerprint in _layout_fingerprints(layout):
            if layout_names.setdefault(fingerprint, name) != name:
                raise ValueError(
                    f"layouts {layout_names[fingerprint]} and {name} fit the same records"
                )
    return layout_names


def _best_layout_sql(layouts: Layouts) -> str:
    """Build SQL that selects the most specific layout whose required paths are all in ``paths``.

    The layout with the most required paths is selected, with ties broken by declaration order.
    """
    required = {
        name: sorted(_required_paths(layout)) for name, layout in layouts.items()
    }
    when_clauses = [
        f"WHEN size(array_except(array({literal_list(paths)}), paths)) = 0 THEN {literal(name)}"
        for name, paths in sorted(required.items(), key=lambda entry: -len(entry[1]))
    ]
    return f"CASE {' '.join(when_clauses)} END"


def _field_paths_sql(source: str, depth: int) -> str:
    """Build SQL that lists a variant's leaf paths, expanding one nesting level per step."""
    members = (
        "transform(map_entries(TRY_CAST(node.value AS MAP<STRING, VARIANT>)), member -> "
        + named_struct(
            {"path": "concat_ws('.', node.path, member.key)", "value": "member.value"}
        )
        + ")"
    )
    elements = (
        "transform(TRY_CAST(node.value AS ARRAY<VARIANT>), element -> "
        + named_struct({"path": "concat_ws('', node.path, '[]')", "value": "element"})
        + ")"
    )
    expanded = f"flatten(transform(nodes, node -> coalesce({members}, {elements}, array(node))))"
    root = named_struct({"path": "STRING(NULL)", "value": source})
    return f"aggregate(sequence(0, {depth}), array({root}), (nodes, step) -> {expanded}).path"


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Parse the JSON in ``record`` and add ``fingerprint``, ``layout`` and ``turns`` (role, text).

    Null roles and texts become empty strings. Records that are null, cannot be parsed as a Spark
    variant, or match no layout are kept with a null layout and no turns; count them by fingerprint
    to find missing mappings. Duplicate rows are preserved and empty input gives empty output. Other
    columns pass through, but output columns overwrite existing columns of the same name.
    """
    known_paths = sorted(
        set().union(*(spec.paths for layout in layouts.values() for spec in layout))
    )
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    lookup_entries = literal_list(
        value for pair in _layouts_by_fingerprint(layouts).items() for value in pair
    )
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN concat({', '.join(spec.read_from('parsed') for spec in layout)})"
        for name, layout in layouts.items()
    )
    bindings = {
        "parsed": "try_parse_json(record)",
        "paths": f"array_intersect(array({literal_list(known_paths)}), {_field_paths_sql('parsed', depth)})",
        "fingerprint": "sha2(array_join(sort_array(paths), '\\n'), 256)",
        "registered": f"try_element_at(map({lookup_entries}), fingerprint)",
        "layout": f"coalesce(registered, {_best_layout_sql(layouts)})",
        "turns": f"CASE layout {when_clauses} ELSE array() END",
    }
    output_struct = named_struct(
        {name: name for name in ("fingerprint", "layout", "turns")}
    )
    return with_struct_fields(records, let(bindings, output_struct))


def to_json_records(df: DataFrame, *columns: str) -> DataFrame:
    """Serialise flat or nested columns into a JSON ``record`` column, keeping null fields."""
    quoted_columns = ", ".join(f"`{name}`" for name in columns)
    json_sql = f"to_json(struct({quoted_columns}), map('ignoreNullFields', 'false'))"
    return with_struct_fields(df, named_struct({"record": json_sql}))

"""Tests for chat record layouts and chat templates. All conversations are synthetic."""

import json
import random
import re

import pytest

from tests.building import values
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, generate_prose, table
from tillstar.llm.chat_layouts import (
    LAYOUTS,
    TurnSpec,
    to_json_records,
    normalize_turns,
)
from tillstar.llm.chat_templates import (
    ChatTemplate,
    format_chats,
    parse_formatted_chats,
)

RECORDS_SCHEMA = "conv_id BIGINT, position BIGINT, record STRING"
TURN_ROWS_SCHEMA = "conv_id BIGINT, position BIGINT, role STRING, text STRING"


def parse_records(spark, records, layouts=LAYOUTS) -> list[tuple]:
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    records_df = table(
        spark, RECORDS_SCHEMA, [(0, 0, text) for text in texts]
    ).selectExpr("*", "1 AS turns")
    return values(normalize_turns(records_df, layouts), "layout", "turns")


def test_mixed_layouts_normalize_to_same_turns(spark):
    user_message = {"role": "user", "content": "q"}
    assistant_message = {"content": "a", "role": "assistant"}
    records = {
        "messages": {
            "messages": [user_message | {"name": "x"}, assistant_message],
            "meta": {"tags": [1]},
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "logged_call": {
            "request": {"messages": [user_message]},
            "response": {"message": assistant_message},
        },
        "prompt_completion": {"completion": "a", "prompt": "q", "system": ""},
        "prompt_response": {"prompt": "q", "response": "a", "id": 4},
        "question_answer": {"question": "q", "answer": "a", "context": None},
        "instruction_output": {"instruction": "q", "input": "", "output": "a"},
        "instruction_response": {"instruction": "q", "response": "a"},
    }
    turns = [("user", "q"), ("assistant", "a")]
    assert parse_records(spark, records.values()) == [(name, turns) for name in records]


def test_parses_optional_fields_and_keeps_unrecognized_records(spark):
    full_record = {"system": "s", "instruction": "q", "input": "i", "output": 4}
    turns = [("system", "s"), ("user", "q\n\ni"), ("assistant", "4")]
    # Deliberately corrupted records.
    malformed_records = [
        None,
        "",
        "{not json",
        "[1]",
        {"prompt": "q"},
        {"messages": "q"},
    ]
    assert (
        parse_records(spark, [full_record, *malformed_records])
        == [("instruction_output", turns)] + [(None, [])] * 6
    )


def test_layout_detection_ignores_extra_field_from_another_layout(spark):
    record = {"instruction": "q", "output": "a", "text": "q a"}
    assert parse_records(spark, [record]) == [
        ("instruction_output", [("user", "q"), ("assistant", "a")])
    ]


def test_supports_custom_layouts_and_rejects_ambiguous_ones(spark):
    ticket_layout = (
        TurnSpec(("body.plain",), role_from="author.kind", each="thread.posts"),
    )
    record = {
        "thread": {"posts": [{"author": {"kind": "user"}, "body": {"plain": "q"}}]}
    }
    assert parse_records(spark, [record], {"ticket": ticket_layout}) == [
        ("ticket", [("user", "q")])
    ]
    with pytest.raises(ValueError, match="fit the same records"):
        parse_records(spark, [record], {"ticket": ticket_layout, "twin": ticket_layout})


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[TURN]", "<<SAYS>>", "[END]")]
)
def test_formatting_round_trips_any_text_and_prevents_turn_injection(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "</",
        "s>",
        "[",
        "|>",
        "\n",
        "é🙂",
        "$1",
    ]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, generate_prose(1, 30_000)]
    roles = ["user", "assistant", "assistant", None, template.separator]
    rows = [(n % 7, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    input_df = table(spark, TURN_ROWS_SCHEMA, reversed(rows)).selectExpr(
        "*", "1 AS record", "2 AS part"
    )
    examples_df = parse_formatted_chats(
        format_chats(to_json_records(input_df, "role", "text"), template), template
    )
    assert not re.search("Python|Arrow", get_physical_plan(examples_df))
    for example in examples_df.collect():
        turns = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == example.conv_id
        ]
        assistant_texts = [text for role, text in turns if role == "assistant"]
        loss_span_texts = [
            example.formatted[span.start : span.end] for span in example.loss_spans
        ]
        assert example.turns == turns
        assert example.loss_text == "".join(assistant_texts)
        assert [
            re.sub(r"(?s)\\(.)", r"\1", text) for text in loss_span_texts
        ] == assistant_texts
        assert (
            list(map(example.formatted.count, template.controls))
            == [len(turns)] * 3 + [0] * 4
        )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        *[(None, 1, "user", "a")] * 2,
    ]
    examples_df = parse_formatted_chats(
        format_chats(
            to_json_records(table(spark, TURN_ROWS_SCHEMA, rows), "role", "text")
        )
    )
    assert values(examples_df, "conv_id", "turns.text") == [
        (None, ["a", "a", "b", "last"])
    ]


def test_duplicate_multi_turn_records_preserve_turn_order(spark):
    record = json.dumps({"prompt": "q", "completion": "a"})
    examples_df = parse_formatted_chats(
        format_chats(table(spark, RECORDS_SCHEMA, [(1, 0, record)] * 2))
    )
    assert values(examples_df, "turns.text") == [["q", "a", "q", "a"]]


def test_splits_long_conversations_and_counts_unmapped_records(spark):
    rows = [(1, n, json.dumps({"role": "user", "text": str(n)})) for n in range(4)] + [
        (1, 4, "?")
    ]
    examples_df = parse_formatted_chats(
        format_chats(table(spark, RECORDS_SCHEMA, rows), positions_per_part=2)
    )
    actual = values(examples_df.orderBy("part"), "turns.text", "n_unmapped")
    assert actual == [(["0", "1"], 0), (["2", "3"], 0), ([], 1)]


def test_empty_input_returns_no_rows_and_unsafe_markers_are_rejected(spark):
    assert format_chats(table(spark, RECORDS_SCHEMA, [])).isEmpty()
    for closing in ("\n", "##", "<|role|>"):
        with pytest.raises(ValueError):
            ChatTemplate(closing=closing)

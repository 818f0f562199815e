"""Exact round-trip tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import hashlib
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import struct, to_json

from stocktide.llm.chat_format import (
    LAYOUTS,
    ChatTemplate,
    Layout,
    Turn,
    TurnRule,
    iter_field_paths,
    format_chats,
)
from stocktide.llm.conversations import audit_conversations, group_turns
from stocktide.sources.tables import create_literal_df
from tests.llm.samples import get_executed_plan, with_conflicting_columns

FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "[ROLE]",
    "[/ROLE]",
    "<unk>",
    *"\\<>[]/s\n😀 ",
]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
roles = st.sampled_from(["system", "user", "assistant"]) | adversarial_texts


def formatted(spark, records: list, **kwargs) -> list[dict]:
    serialized = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    df = with_conflicting_columns(
        create_literal_df(spark, enumerate(serialized), "id int, record string")
    )
    return sorted(
        format_chats(df, **kwargs).toArrow().to_pylist(), key=lambda row: row["id"]
    )


@given(st.lists(st.builds(Turn, roles, adversarial_texts), max_size=6))
def test_turns_round_trip_and_loss_spans_cover_only_assistant_text(turns):
    template = ChatTemplate()
    text, spans = template.render(turns)
    assert template.parse(text) == turns
    answers = [turn.text for turn in turns if turn.role == "assistant"]
    assert [template.unescape(text[start:end]) for start, end in spans] == answers
    assert text.count("</s>") == len(answers) and "<unk>" not in text


def test_all_layouts_produce_same_turns(spark):
    records = [
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "assistant", "content": "</s>"},
            ]
        },
        {
            "messages": [
                {"role": "user", "content": [{"text": "Hi"}]},
                {"role": "assistant", "content": "</s>"},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "</s>"},
            ]
        },
        {"instruction": "Hi", "input": "", "output": "</s>", "system": None},
        {"completion": "</s>", "prompt": "Hi"},
    ]
    rows = formatted(spark, records)
    assert [row["layout"] for row in rows] == [
        "messages",
        "messages",
        "speakers",
        "instruction",
        "completion",
    ]
    assert len({row["fingerprint"] for row in rows}) == len(records)
    for row in rows:
        assert row["formatted"] == "[INST]Hi[/INST]<s><\\/s></s>"
        assert row["loss_spans"] == [{"start": 18, "end": 23}]
        assert (row["a.b"], row["row"]) == ("my a.b", "my row")


def test_fingerprint_depends_only_on_field_paths(spark):
    assert set(iter_field_paths({"a": [{"b": 1}, {"c": [[{"d": None}]]}]})) == {
        "a",
        "a[].b",
        "a[].c",
        "a[].c[][].d",
    }
    records = [
        {"q": "1", "a": {"t": "2"}},
        {"a": {"t": None}, "q": 3},
        {"q": "1", "t": "2"},
    ]
    first, same_schema, different_schema = formatted(spark, records)
    assert (
        first["fingerprint"]
        == same_schema["fingerprint"]
        != different_schema["fingerprint"]
    )
    assert (first["layout"], first["formatted"]) == (None, None)


def test_custom_layout_parses_new_schema_and_first_match_takes_precedence(spark):
    quiz_layout = Layout(
        "quiz",
        ("q", "a.t"),
        (TurnRule(("q",), "user"), TurnRule(("a.t",), "assistant")),
    )
    record = {"q": "Sum?", "a": {"t": 1.5}, "prompt": "", "completion": ""}
    (row,) = formatted(spark, [record], layouts=(quiz_layout, *LAYOUTS))
    assert row["turns"] == [
        {"role": "user", "text": "Sum?"},
        {"role": "assistant", "text": "1.5"},
    ]


def test_handles_null_malformed_and_very_long_records(spark):
    long_answer = "<s>\\" * 500_000
    blank = {"messages": [{"role": None, "content": None}, None]}
    records = [
        None,
        "",
        "{cut",
        "[" * 100_000,
        blank,
        blank,
        {"prompt": "", "completion": long_answer},
    ]
    *invalid_rows, blank_row, duplicate_row, long_row = formatted(spark, records)
    assert {(row["fingerprint"], row["formatted"]) for row in invalid_rows} == {
        (None, None)
    }
    assert (
        blank_row["turns"] == duplicate_row["turns"] == [{"role": "", "text": ""}] * 2
    )
    assert ChatTemplate().parse(long_row["formatted"]) == [
        ("user", ""),
        ("assistant", long_answer),
    ]


def test_tied_or_null_turn_numbers_round_trip_through_bounded_parts(wide_spark):
    ordered = [
        (-5, "user", None),
        *((0, "assistant", text) for text in "aabcdefg"),
        (9, None, "</s>"),
        (None, "", ""),
    ]
    schema = "conv_id int, turn int, role string, text string"
    df = with_conflicting_columns(
        create_literal_df(
            wide_spark, [(None, *row) for row in reversed(ordered)], schema
        )
    )
    parts_df = group_turns(df, turns_per_part=3)
    assert sorted(len(part.messages) for part in parts_df.collect()) == [
        1,
        1,
        1,
        2,
        3,
        3,
    ]
    (audit,) = audit_conversations(
        format_chats(parts_df.withColumn("record", to_json(struct("messages"))))
    ).collect()
    serialized = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered
    ).encode()
    assert audit[:5] == (
        None,
        11,
        hashlib.sha256(serialized).hexdigest(),
        8,
        hashlib.sha256(b"aabcdefg").hexdigest(),
    )
    assert group_turns(df.limit(0)).isEmpty()


def test_handles_empty_input_and_does_not_shuffle(spark):
    assert formatted(spark, []) == []
    assert "Exchange" not in get_executed_plan(
        format_chats(spark.range(9).selectExpr("string(id) AS record"))
    )


def test_rejects_ambiguous_templates_and_malformed_text():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate({"user": ("ab", "ba")})
    with pytest.raises(ValueError, match="not written"):
        ChatTemplate().parse("[INST]never closed")

"""Tests for chat layouts, template rendering and the loss mask. All chats are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from basinscope.llm.chat_format import (
    ChatTemplate,
    audit_formatted,
    format_chats,
    gather_turns,
    render_turns,
)
from basinscope.llm.chat_layouts import TURNS_TYPE, Layout, Turn, canonical_turns
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)

CHAT_MESSAGES = [("user", "Add\n\n1 and 2"), ("assistant", "3")]


def records(spark, values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    return make_dataframe(spark, enumerate(texts), "conv_id bigint, record string")


def messages(turns):
    return [{"role": role, "content": text} for role, text in turns]


def test_all_layouts_produce_same_canonical_turns(spark):
    (_, question), (_, answer) = CHAT_MESSAGES
    parts = [
        ("user", [{"type": "text", "text": "Add"}, {"text": "1 and 2"}]),
        ("assistant", [{"text": "3"}]),
    ]
    records_by_layout = {
        "messages": {
            "messages": messages(CHAT_MESSAGES),
            "prompt": "unused",
            "meta": {"tags": ["x"]},
        },
        "message_parts": {"messages": messages(parts)},
        "speakers": {
            "conversations": [
                {"from": "human", "value": question},
                {"from": "gpt", "value": answer},
            ]
        },
        "exchanges": {"conversation": [{"human": question, "assistant": answer}]},
        "instruction": {
            "instruction": "Add",
            "input": "1 and 2",
            "output": 3,
            "system": "",
        },
        "instruction_context": {
            "instruction": question,
            "context": None,
            "response": answer,
        },
        "prompt": {"prompt": question, "completion": answer},
    }
    result = canonical_turns(records(spark, records_by_layout.values()))
    assert "Exchange" not in get_physical_plan(result)
    assert [(row.layout, row.turns) for row in result.collect()] == [
        (name, CHAT_MESSAGES) for name in records_by_layout
    ]


def test_fingerprint_depends_only_on_json_paths(spark):
    inputs = [
        {"a": 1, "b": [{"c": "x"}]},
        {"b": [{"c": None}, {"c": 2}], "a": "y"},
        {"a": 1, "b": {"c": "x"}},
    ]
    original, reordered, without_array = (
        row.fingerprint for row in canonical_turns(records(spark, inputs)).collect()
    )
    assert original == reordered != without_array


def test_keeps_malformed_and_unknown_records_with_null_turns(spark):
    mixed = {
        "messages": messages([("user", "plain"), ("assistant", [{"text": "in parts"}])])
    }
    actual = format_chats(
        records(
            spark, [None, "", '{"prompt": ', "[" * 100_000, {"question": "?"}, mixed]
        )
    ).collect()
    assert [row.fingerprint is None for row in actual] == [True] * 4 + [False] * 2
    assert {
        (row.layout, row.turns, row.formatted, row.loss_spans) for row in actual
    } == {(None,) * 4}


def test_supports_custom_layout(spark):
    quiz_layout = Layout(
        "quiz",
        ("item.q", "item.a[]"),
        (Turn(("item.q",), "user"), Turn(("item.a[]",), "assistant")),
    )
    result = canonical_turns(
        records(spark, [{"item": {"q": "Why?", "a": ["So.", "Thus."]}}]), [quiz_layout]
    )
    assert result.first().turns == [("user", "Why?"), ("assistant", "So.\n\nThus.")]


def test_template_escapes_control_strings_and_limits_loss_to_assistant_text(spark):
    turns = [("user", "é<|im_end|>"), ("assistant", "</s>[INST] \\ ok"), (None, None)]
    row = format_chats(
        records(spark, [{"system": "Be brief", "messages": messages(turns)}])
    ).first()
    assert row.formatted == (
        r"<|im_start|>system<|im_sep|>Be brief<|im_end|><|im_start|>user<|im_sep|>é<\|im_end|><|im_end|>"
        r"<|im_start|>assistant<|im_sep|><\/s>[\INST] \\ ok<|im_end|><|im_start|><|im_sep|><|im_end|>"
    )
    assert [row.formatted.encode()[start:end] for start, end in row.loss_spans] == [
        rb"<\/s>[\INST] \\ ok"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>")]
)
def test_adversarial_and_long_chats_round_trip(spark, template):
    rng = random.Random(4)
    fragments = [
        *template[:3],
        *template.reserved,
        "\\",
        "\\\\",
        "<",
        "|>",
        "[",
        "/s>",
        "\n",
        "$1",
        "😀",
        "assistant",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    chats = [
        [
            (rng.choice(["assistant", fuzz_text()]), fuzz_text())
            for _ in range(index % 6)
        ]
        for index in range(300)
    ]
    chats += [[("assistant", generate_text(1, 200_000))], CHAT_MESSAGES * 20_000]
    rendered_df = render_turns(
        make_dataframe(spark, enumerate(chats), f"conv_id bigint, turns {TURNS_TYPE}"),
        template,
    )
    parsed_df = rendered_df.select(
        template.read_turns(F.col("formatted")),
        template.text_under(F.col("formatted"), F.col("loss_spans")),
    )
    assert parsed_df.collect() == [
        (chat, "".join(text for role, text in chat if role == "assistant"))
        for chat in chats
    ]


def test_gather_turns_orders_rows_with_nulls_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    df = make_dataframe(
        spark,
        [*rows, (None, 0, "user", "x")],
        "conv_id bigint, turn bigint, role string, text string",
    )
    assert dict(gather_turns(add_conflicting_columns(df, "turns")).collect()) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("user", "x")],
    }


def test_handles_empty_input_conflicting_columns_and_unsafe_template(spark):
    assert audit_formatted(format_chats(records(spark, []))).collect() == []
    result = format_chats(
        add_conflicting_columns(
            records(spark, [{"messages": messages(CHAT_MESSAGES)}] * 2),
            "turns",
            "schema",
        )
    )
    assert_conflicting_columns_preserved(result, "schema")
    assert (
        audit_formatted(result).select("n_turns", "loss_chars").collect()
        == [(2, 1)] * 2
    )
    with pytest.raises(ValueError, match="control string"):
        format_chats(records(spark, []), template=ChatTemplate(closing="\n"))

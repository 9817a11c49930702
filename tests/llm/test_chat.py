"""Tests for chat normalization and formatting. All chat records are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from cupel.llm.chat import (
    LAYOUTS,
    FieldMapping,
    Layout,
    ChatTemplate,
    extract_field_paths,
    format_turns,
    aggregate_turns,
    extract_masked_text,
    wrap_single_turns,
    to_canonical_turns,
)
from cupel.llm.tables import CONVERSATIONS
from cupel.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import evaluate, get_physical_plan

EXCHANGE = [("user", "Q"), ("assistant", "A")]
TURNS_SCHEMA = "conv_id int, turns array<struct<role: string, text: string>>"


def convert(spark, records, **kwargs):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = with_conflicting_columns(
        create_local_df(spark, enumerate(texts), "at int, record string"),
        "turns",
        "layout",
        "path",
    )
    return to_canonical_turns(df, **kwargs).orderBy("at").collect()


def test_converts_each_layout_to_canonical_turns(spark):
    cases = [
        (
            {
                "messages": [
                    {"role": "user", "content": "Q"},
                    {"content": "A", "role": "assistant"},
                ]
            },
            "messages",
            EXCHANGE,
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        (
            {"dialog": {"turns": [{"speaker": "tool", "utterance": {"text": "T"}}]}},
            "dialog",
            [("tool", "T")],
        ),
        ({"prompt": "Q", "completion": "A", "system": None}, "completion", EXCHANGE),
        (
            {"prompt": "Q", "response": "A", "system": "S"},
            "response",
            [("system", "S"), *EXCHANGE],
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        (
            {"instruction": "Q", "input": "I", "output": 7},
            "instruction",
            [("user", "Q\n\nI"), ("assistant", "7")],
        ),
        (
            {"prompt": '{"a": 1}', "completion": ""},
            "completion",
            [("user", '{"a": 1}'), ("assistant", "")],
        ),
        (
            {"messages": [{"role": None, "content": "Q"}, {"role": "user"}]},
            "messages",
            [("", "Q"), ("user", "")],
        ),
        *(
            (record, None, None)
            for record in (
                None,
                "",
                "{cut",
                "[1]",
                {},
                {"prompt": "Q"},
                {"messages": []},
            )
        ),
        ({"prompt": {"text": "Q"}, "completion": "A"}, None, None),
        ({"messages[].role": "user", "messages[].content": "Q"}, None, None),
    ]
    actual = convert(spark, [record for record, *_ in cases])
    assert [(row.layout, row.turns) for row in actual] == [
        (layout, turns) for _, layout, turns in cases
    ]
    assert {row.path for row in actual} == {"mine"}


def test_schema_fingerprint_depends_only_on_known_paths(spark):
    records = [
        {"prompt": "a", "response": "b"},
        {"id": {"more": [1]}, "response": "c", "prompt": "d"},
        {"prompt": "a", "completion": "b"},
    ]
    baseline, reordered, other_layout = (
        row.schema_fingerprint for row in convert(spark, records)
    )
    assert baseline == reordered != other_layout
    [paths] = evaluate(
        spark,
        lambda text: extract_field_paths(F.parse_json(text), 4),
        ['{"a":[{"b":1},{"b":{"c":2}}],"d":0}'],
    )
    assert sorted(paths) == ["a[].b", "a[].b.c", "d"]


def test_supports_custom_layout_and_rejects_duplicate_layouts(spark):
    forum_layout = Layout(
        "forum",
        (
            FieldMapping("user", ("post.title", "post.body")),
            FieldMapping("assistant", ("best.body",)),
        ),
    )
    [row] = convert(
        spark,
        [{"post": {"title": "T", "body": "B"}, "best": {"body": "A"}}],
        layouts=[*LAYOUTS, forum_layout],
    )
    assert (row.layout, row.turns) == (
        "forum",
        [("user", "T\n\nB"), ("assistant", "A")],
    )
    with pytest.raises(ValueError):
        convert(spark, [], layouts=[forum_layout, forum_layout])


def test_template_delimits_turns_and_builds_assistant_loss_mask(spark):
    df = create_local_df(
        spark,
        [(1, [("user", "### a"), ("assistant", "</turn>🙂")]), (2, []), (3, None)],
        TURNS_SCHEMA,
    )
    first_row, *other_rows = (
        format_turns(with_conflicting_columns(df, "formatted", "loss_mask"))
        .orderBy("conv_id")
        .collect()
    )
    assert (
        first_row.formatted
        == "### user: #\\## a</turn>\n### assistant: <\\/turn>🙂</turn>\n"
    )
    assert first_row.loss_mask == "0" * 39 + "1" * 9 + "0" * 8
    assert [(row.formatted, row.loss_mask) for row in other_rows] == [
        ("", ""),
        (None, None),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "|>\n", "<|end|>")]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(9)
    fragments = [
        template.start,
        template.separator,
        template.end,
        *template.end,
        "#",
        "\\",
        "\n",
        "\r",
        ":",
        " ",
        "🙂",
        "$1",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (
                rng.choice(["assistant", "user", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    chats.append([("assistant", "é\\" * 100_000), *EXCHANGE * 2000])
    formatted_df = format_turns(
        create_local_df(spark, enumerate(chats), TURNS_SCHEMA), template
    )
    text_col = F.col("formatted")
    parsed_df = formatted_df.select(
        "conv_id",
        text_col,
        template.parse(text_col),
        extract_masked_text(text_col, F.col("loss_mask")),
    )
    for conv_id, formatted, turns, loss_text in parsed_df.collect():
        assert turns == chats[conv_id] and formatted.count(template.end) == len(turns)
        assert loss_text == "".join(text for role, text in turns if role == "assistant")


def test_per_turn_formatting_matches_full_conversation_without_shuffle(spark):
    turns = [("user", "### a"), ("assistant", "</turn>\\"), (None, None)] * 50
    df = create_local_df(
        spark,
        [(1, turn, *content) for turn, content in enumerate(turns)],
        CONVERSATIONS.schema,
    )
    per_turn_df = format_turns(wrap_single_turns(with_conflicting_columns(df, "turns")))
    expected = format_turns(aggregate_turns(df)).first()
    turn_rows = per_turn_df.orderBy("turn").collect()
    assert all(
        "".join(row[name] for row in turn_rows) == expected[name]
        for name in ("formatted", "loss_mask")
    )
    assert "Exchange" not in get_physical_plan(per_turn_df)


def test_turn_order_is_deterministic_and_plan_has_no_python_udfs(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "u", "t")] * 2
    aggregated_df = aggregate_turns(
        with_conflicting_columns(
            create_local_df(spark, rows, CONVERSATIONS.schema), "turns"
        )
    )
    assert dict(aggregated_df.collect()) == {
        1: [("", ""), ("user", "a"), ("user", "b"), ("user", "z")],
        None: [("u", "t")] * 2,
    }
    plan = get_physical_plan(
        format_turns(
            to_canonical_turns(aggregated_df.select(F.to_json("turns").alias("record")))
        )
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert format_turns(
        aggregate_turns(create_local_df(spark, [], CONVERSATIONS.schema))
    ).isEmpty() and not convert(spark, [])

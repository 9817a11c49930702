"""The strict JSON functions against Python's parser. The damaged texts are made up for the tests."""

import json
import random

import pytest
from pyspark.sql import functions as F

from cupel.functions import json_text
from tests.support import evaluate

INVALID = object()
EDGE_CASES = [
    *(
        None,
        "",
        " ",
        "null",
        "0",
        "-",
        "01",
        "1.",
        "NaN",
        "Infinity",
        "tru",
        '""',
        "[]",
        "{}",
        "﻿{}",
        " {}",
    ),
    *(
        "{} x",
        "{}{}",
        "{},{}",
        '{},"b":1',
        '1],"b":[2',
        "{}}",
        "{}}}",
        "[{},]",
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
    ),
    *(
        '{"a":"x\t, "b":"y"}',
        '{"a":"x","b":[1,,]}',
        '{"a":"x","z":"\\q"}',
        '{"a":1 /* note */}',
        '{"a":NaN}',
    ),
    *(
        '{"a":1,"a":"1"}',
        '{"a":"1","b":2,"a":null}',
        '{"\\u0061":"\\\\","b":"\\""}',
        '{"a":1e2,"b":1.0,"c":-5}',
    ),
    '{"a":123456789012345678901234567890}',
    r'{"\u0022 a":"\u0022 \\u0022 \\\u0022 \u005cu0022 ", " ":" \" ", "b":[" ", {"\" ":"\\"} , "\u0022 "]}',
    r'[{"\u0022 ":" \" "} , " {", "{}"]',
    json.dumps({"a": '\\"' * 50_000, "b": ["x" * 200_000]}),
]


def random_value(rng, depth=0):
    scalars = [
        None,
        True,
        False,
        0,
        -7,
        2.5,
        "",
        "7",
        "true",
        '{"a":1}',
        'say "hi"\\',
        "é🙂\n",
    ]
    sample = rng.random()
    if depth > 2 or sample < 0.15 + 0.25 * depth:
        return rng.choice(scalars)
    if rng.random() < 0.35:
        return [random_value(rng, depth + 1) for _ in range(rng.randrange(3))]
    return {
        rng.choice(["a", "b", "A", "", "é"]): random_value(rng, depth + 1)
        for _ in range(rng.randrange(4))
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    valid_texts = [
        json.dumps(random_value(rng), indent=rng.choice([None, 1]), ensure_ascii=False)
        for _ in range(600)
    ]
    mutated_texts = []
    for text in valid_texts * 2:
        pos = rng.randrange(len(text))
        mutated_texts.append(
            text[:pos]
            + rng.choice(["", *'{}[],:"\\ 1'])
            + text[pos + rng.choice([0, 1, len(text)]) :]
        )
    return EDGE_CASES + valid_texts + mutated_texts


def load(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def matches_bronze_value(text, value):
    """Return whether ``text`` is the bronze column representation of ``value``."""
    if value is None or isinstance(value, str):
        return text == value
    return json.dumps(json.loads(text)) == json.dumps(value)


def test_is_json_requires_single_complete_value(spark, texts):
    assert evaluate(spark, json_text.is_json, texts) == [
        load(text) is not INVALID for text in texts
    ]


def test_is_object_requires_single_complete_object(spark, texts):
    assert evaluate(spark, json_text.is_object, texts) == [
        isinstance(load(text), dict) for text in texts
    ]


def test_parse_value_reads_fields_by_exact_name_as_strings(spark, texts):
    actual = evaluate(
        spark,
        lambda text: json_text.parse_value(text, json_text.record_type(["a", "b"])),
        texts,
    )
    for text, fields in zip(texts, actual, strict=True):
        value = load(text)
        assert (fields is not None) == isinstance(value, dict), text
        assert (
            fields is None
            or matches_bronze_value(fields.a, value.get("a"))
            and matches_bronze_value(fields.b, value.get("b"))
        ), text


def test_parse_records_accepts_only_arrays_of_objects(spark, texts):
    actual = evaluate(spark, lambda text: json_text.parse_records(text, ["a"]), texts)
    for text, records in zip(texts, actual, strict=True):
        value = load(text)
        if isinstance(value, list) and all(
            isinstance(element, dict) for element in value
        ):
            assert all(
                matches_bronze_value(record.a, element.get("a"))
                for record, element in zip(records, value, strict=True)
            )
        else:
            assert records is None, text


def described_members(text):
    extractors = {
        "name": json_text.member_name,
        "kind": json_text.member_kind,
        "text": json_text.member_text,
    }
    return F.transform(
        json_text.members(text),
        lambda member: F.struct(
            *(extract(member).alias(field) for field, extract in extractors.items())
        ),
    )


def test_members_report_type_and_last_value_per_key(spark, texts):
    json_types = {
        bool: "boolean",
        int: "integer",
        float: "fraction",
        str: "string",
        list: "array",
        dict: "object",
    }
    for text, members in zip(
        texts, evaluate(spark, described_members, texts), strict=True
    ):
        value = load(text)
        if not isinstance(value, dict):
            assert members is None, text
            continue
        assert sorted(member.name for member in members) == sorted(value), text
        for member in members:
            assert member.kind == json_types.get(type(value[member.name]), "null"), text
            assert matches_bronze_value(member.text, value[member.name]), text


def test_object_texts_skips_strings_that_look_like_objects(spark, texts):
    for text, actual in zip(
        texts, evaluate(spark, json_text.object_texts, texts), strict=True
    ):
        value = load(text)
        expected = [
            element
            for element in (value if isinstance(value, list) else [value])
            if isinstance(element, dict)
        ]
        assert [json.loads(element) for element in actual or []] == expected, text


def test_injected_sentinel_cannot_end_parsing_early(spark):
    [guessed_sentinel] = evaluate(spark, F.xxhash64, ['{"email":"a"}'])
    texts = [
        f'{{"email":"a"}},"{sentinel}":null}}}} junk'
        for sentinel in ("~end of value~", guessed_sentinel)
    ]
    assert evaluate(spark, json_text.is_object, texts) == [False, False]

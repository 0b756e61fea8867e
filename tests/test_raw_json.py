"""Tests for parsing untrusted JSON. All payloads are synthetic; many are deliberately malformed."""

import json
import random

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import array, col, transform_values

from skytally.functions import raw_json
from skytally.schemas import DETAIL, DOUBLE, INT, LONG, TEXT, TIME_DETAILS, record
from tests.builders import create_df

TYPE_NAMES = {
    list: "array",
    bool: "boolean",
    float: "float",
    int: "integer",
    dict: "object",
    str: "string",
    type(None): None,
}
EDGE_CASE_STRINGS = [
    "",
    "~",
    "~a",
    "1~",
    "true",
    "{",
    "[1]",
    "12",
    'a"b',
    "a\\",
    '":',
    "é🛫",
    "\n",
    " ",
]


def evaluate_expression(spark, bodies, expression):
    df = create_df(spark, "body string", [(body,) for body in bodies])
    return [row[0] for row in df.select(expression).collect()]


def random_value(rng, depth=2):
    scalars = [None, True, False, 0, -17, 2**70, 1.5, -2.5e-7, 1e21, *EDGE_CASE_STRINGS]
    if depth == 0 or rng.random() < 0.6:
        return rng.choice(scalars)
    if rng.random() < 0.5:
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return random_object(rng, depth - 1)


def random_object(rng, depth=2):
    return {
        key: random_value(rng, depth)
        for key in rng.sample(EDGE_CASE_STRINGS, rng.randrange(5))
    }


def is_json_object(body):
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


def test_parsed_types_and_text_match_stdlib_json(spark):
    rng = random.Random(1)
    objects = [random_object(rng) for _ in range(500)]
    bodies = [
        json.dumps(value, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5)
        for value in objects
    ]
    type_and_text_col = transform_values(
        raw_json.parse_members(col("body")),
        lambda _, token: array(raw_json.type_of(token), raw_json.decode(token, TEXT)),
    )

    def get_type_and_text(value):
        compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return [
            TYPE_NAMES[type(value)],
            value if isinstance(value, str | None) else compact_json,
        ]

    expected = [
        {key: get_type_and_text(value) for key, value in members.items()}
        for members in objects
    ]
    assert evaluate_expression(spark, bodies, type_and_text_col) == expected


def test_corrupted_bodies_are_accepted_iff_valid_json_objects(spark):
    rng = random.Random(2)
    bodies = []
    for _ in range(3000):
        body = json.dumps({"id": random_value(rng), **random_object(rng)})
        offset = rng.randrange(len(body) + 1)
        inserted_char = rng.choice(["", *'{}[]",:\\ 0.-ex~'])
        bodies.append(
            body[:offset]
            + inserted_char
            + rng.choice([body[offset:], body[offset + 1 :], ""])
        )
        bodies.append(body)
    expected = [is_json_object(body) for body in bodies]
    assert 0.2 < sum(expected) / len(expected) < 0.8

    body = col("body")
    for tokens in (
        raw_json.parse_members(body),
        raw_json.parse_object(body, record(id=TEXT)),
    ):
        accepted = evaluate_expression(spark, bodies, tokens.isNotNull())
        assert [
            text
            for text, is_accepted, is_valid in zip(bodies, accepted, expected)
            if is_accepted != is_valid
        ] == []


def test_large_bodies_are_parsed_without_truncation(spark):
    values = [["a"] * 300_000, '"\n' * 300_000, [{"ts": 1, "lat": 0.5}] * 100_000]
    bodies = [json.dumps({"value": [value]}) for value in values]
    text_col = raw_json.decode(raw_json.parse_members(col("body"))["value"], TEXT)
    assert [
        json.loads(decoded)[0]
        for decoded in evaluate_expression(spark, bodies, text_col)
    ] == values


def test_parse_object_returns_null_unless_body_is_single_object(spark):
    bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '"x"',
        "[{}]",
        "{}{}",
        "{},{}",
        "{'id':1}",
        '{"id":NaN}',
    ]
    bodies += ['{},{"id":"~"}]', '{"id":"a"}] x', "{1:2}", '{"id":01}']
    bodies += [
        '{"id":"a"}],"values":[{"id":"b"}',
        '{}],"values":[{"id":"\\u007e"},{"id":"b"}',
    ]
    tokens = raw_json.parse_object(col("body"), record(id=TEXT))
    assert evaluate_expression(spark, bodies, tokens) == [None] * len(bodies)


def test_duplicate_key_keeps_last_value_regardless_of_escaping(spark):
    bodies = ['{"id":"first","\\u0069d":"last"}']
    body = col("body")
    assert evaluate_expression(spark, bodies, raw_json.parse_members(body)) == [
        {"id": "last"}
    ]
    assert evaluate_expression(
        spark, bodies, raw_json.parse_object(body, record(id=TEXT))
    ) == [Row(id="last")]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            TEXT,
            {
                "1.50": "1.50",
                "0.0005": "0.0005",
                "1E3": "1E3",
                "-0": "-0",
                "[ 1.0 ]": "[1.0]",
            },
        ),
        (
            DOUBLE,
            {
                "1": 1.0,
                '"2.5"': 2.5,
                "1e2": 100.0,
                '"NaN"': None,
                '"1f"': None,
                "[1]": None,
            },
        ),
        (
            INT,
            {
                '"7"': 7,
                "7.0": 7,
                "7.5": None,
                "2147483648": None,
                "true": None,
                '"N/A"': None,
            },
        ),
        (
            INT,
            {
                "1.00000000000000000001": None,
                "1e-400": None,
                "1250e-1": 125,
                "0.0e-9": 0,
            },
        ),
        (LONG, {str(2**63 - 1): 2**63 - 1, str(2**63): None, '"1~"': None, '""': None}),
        (
            TIME_DETAILS,
            {
                '{"scheduled":{"departure":"5","arrival":"N/A"},"actual":3}': (
                    (5, None),
                    None,
                ),
                "{}": (None, None),
                '"{}"': None,
                "[]": None,
            },
        ),
        (
            DETAIL["trail"].dataType,
            {
                '[{"ts":1,"alt":0.5},7,null,{"lat":"2"}]': [
                    (1, None, None, None),
                    None,
                    None,
                    (None, 2.0, None, None),
                ],
                '["",{"ts":1}]': [None, (1, None, None, None)],
                "[]": [],
                '{"ts":1}': None,
                '"[]"': None,
            },
        ),
    ],
    ids=["text", "double", "int", "digits", "long", "struct", "array"],
)
def test_type_mismatch_nulls_only_the_invalid_value(spark, data_type, cases):
    tokens = raw_json.parse_object(col("body"), record(value=data_type))
    bodies = [f'{{"value": {text}}}' for text in cases]
    assert evaluate_expression(
        spark, bodies, raw_json.decode(tokens["value"], data_type)
    ) == [*cases.values()]

"""Test JSON and number parsing against Python's parser. All malformed input here is intentional."""

import itertools
import json
import random
import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, localcontext

import pytest

from playmart.functions import json_text
from playmart.functions.casts import exact_cast, normalize_number
from playmart.plans.parsing import extract_columns, parse_events
from playmart.quality.delivery import raw_key_drift
from playmart.schema import LOG_DATA, SONG_FILES, TableSpec, quote_sql_string
from playmart.sources.mapping import (
    mapping_by_name,
    mapping_by_position,
    mapping_from_file,
)
from tests.support import (
    MAPPING,
    MAPPING_FILE,
    to_multiset,
    create_df,
    create_event_lines_df,
    create_df_from_tuples,
)

VALID_JSON_OBJECTS = [
    "{}",
    " \t{ \r\n}\r\n",
    '{"a":1.50,"b":-0,"c":1E+400,"d":123456789012345678901234567890.123456789012345678901}',
    '{"a":"true","b":true,"c":"{}","d":{},"e":"[","f":[],"g":null,"h":"null"}',
    '{"a":"1:","b":":1","c":":",":a":2,"":""}',
    r'{"a":"quote \" 12 \\","b":"\\\\","c":"é🎵\n\/","d":1}',
    '{"a":1,"A":2,"a":{"a":[1.10,"x:",null,{"b":-2e-3}]},"b":"é🎵","b":null}',
    r'{"a":"first","a":"]\"last[","n":1.0,"t":false,"s":"7"}',
    '{\n  "a": "two  spaces",\r\n  "b": [\n    1\n  ]\n}\n',
    '{"a":"' + 'long \\" text ' * 20_000 + '"}',
]
INVALID_JSON_OBJECTS = [
    *[
        "",
        " ",
        "1",
        '"{}"',
        "null",
        "[]",
        "[{}]",
        "{",
        "}",
        '{"a"}',
        '{"a":}',
        '{"a":1,}',
        "{a:1}",
    ],
    *[
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        "{}}",
        "{},",
        '{},"whole":true}',
        "{'a':1}",
        '{"a":1}//',
    ],
    *[
        '{"a":01}',
        '{"a":1.}',
        '{"a":.5}',
        '{"a":+1}',
        '{"a":NaN}',
        '{"a":Infinity}',
        '{"a":tru}',
    ],
    *[
        '{"a":"\t"}',
        r'{"a":"\x"}',
        '{"a":[1}',
        '{"a":{"b":01}}',
        "﻿{}",
        "{}\x0c",
        "{}\x00",
    ],
    *[
        "{,}",
        "{{}",
        "{1:2}",
        r'{"a":"\1}',
        r'{"a":"\x,"b":1}',
        '{"a":{"b":1}',
        '{},"a":{}',
    ],
]
JSON_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?")


def parse_json_lossless(text):
    """Parse JSON, preserving the original text of numeric literals."""
    return json.loads(
        text, parse_int=lambda n: ("number", n), parse_float=lambda n: ("number", n)
    )


def evaluate_expression(spark, texts, expression):
    df = create_df_from_tuples(spark, "text string", [(text,) for text in texts])
    return dict(df.selectExpr("text", expression).collect())


def check_json_syntax(spark, texts):
    validity_by_text = evaluate_expression(spark, texts, json_text.is_object("text"))
    assert (
        evaluate_expression(spark, texts, f"{json_text.as_object('text')} IS NOT NULL")
        == validity_by_text
    )
    appended_expr = json_text.append_members("text", ["'new' AS a"])
    assert (
        evaluate_expression(
            spark, texts, f"{json_text.as_object(appended_expr)} IS NOT NULL"
        )
        == validity_by_text
    )
    return validity_by_text


def parse_lines(spark, texts, mapping=MAPPING, path="2025-01-02-events.json"):
    parsed_df = parse_events(
        create_event_lines_df(spark, {path: texts}), mapping, keep=["line_no"]
    )
    return sorted(parsed_df.collect(), key=lambda row: row.line_no)


def test_only_single_json_object_is_valid(spark):
    validity_by_text = check_json_syntax(
        spark, VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS
    )
    assert validity_by_text == {
        **dict.fromkeys(VALID_JSON_OBJECTS, True),
        **dict.fromkeys(INVALID_JSON_OBJECTS, False),
    }


def test_validation_matches_strict_parser_on_fuzzed_json(spark):
    rng = random.Random(4)
    texts = set(VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS)
    for _ in range(6000):
        text = rng.choice(VALID_JSON_OBJECTS[:-1])
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            fragment = rng.choice(["", "", *'{}[]":,\\ 01e.-', '"a":1', "},{"])
            text = text[:offset] + fragment + text[offset + rng.choice([0, 1, 3]) :]
        texts.add(text)

    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    expected = {text: is_json_object(text) for text in texts}
    assert check_json_syntax(spark, texts) == expected
    parsed_rows = parse_lines(spark, list(expected), {"artist": "a", "ts": "b"})
    assert (
        dict(zip(expected, (row.reason != "json" for row in parsed_rows))) == expected
    )


def test_appending_members_preserves_values_and_deduplicates_keys(spark):
    appended_expr = json_text.append_members(
        "text", [quote_sql_string('[new "\\]') + " AS b", "'' AS day"]
    )
    payload_expr = json_text.remove_line_breaks(json_text.as_object(appended_expr))
    for text, payload in evaluate_expression(
        spark, VALID_JSON_OBJECTS, payload_expr
    ).items():
        assert parse_json_lossless(payload) == {
            **parse_json_lossless(text),
            "b": '[new "\\]',
            "day": "",
        }
        assert len(json.loads(payload, object_pairs_hook=list)) == len(
            parse_json_lossless(payload)
        )
        assert not set(payload) & {"\n", "\r"}


def generate_number_literals():
    integer_parts = [
        "0",
        "7",
        "99999",
        "100000",
        str(2**31 - 1),
        str(2**31),
        "9" * 18,
        str(2**63),
    ]
    fractions = [
        "",
        ".0",
        ".5",
        ".141599",
        ".999995",
        "." + "9" * 20,
        "." + "0" * 20 + "1",
    ]
    fractions += ["." + "9" * 45, "." + "0" * 45 + "1", "." + "0" * 45]
    exponents = ["", "e0", "E+1", "e-1", "e5", "e-5", "e46", "e-46", "e400", "e-400"]
    combinations = itertools.product(
        ["", "-"], [*integer_parts, "9" * 45], fractions, [*exponents, "e0000000000002"]
    )
    return ["".join(parts) for parts in combinations]


def expected_numeric_cast(text, scale, limit, rounding=ROUND_DOWN):
    if not JSON_NUMBER_PATTERN.fullmatch(text):
        return None
    with localcontext(prec=1000):
        quantized = Decimal(text).quantize(Decimal(1).scaleb(-(scale or 0)), rounding)
        if scale is None:
            return (
                quantized
                if quantized == Decimal(text) and -limit <= quantized < limit
                else None
            )
        return quantized if abs(quantized) < limit else None


NUMERIC_TYPES = [
    ("int", None, 2**31),
    ("bigint", None, 2**63),
    ("decimal(18,0)", 0, 10**18),
    ("decimal(10,5)", 5, 10**5),
]
INVALID_JSON_NUMBERS = [
    "",
    " 1",
    "1 ",
    "1\n",
    "+1",
    "01",
    "1.",
    ".5",
    "1e",
    "e5",
    "0x10",
    "1d",
    "NaN",
    "٣",
]


@pytest.mark.parametrize("rounding", [ROUND_DOWN, ROUND_HALF_UP])
@pytest.mark.parametrize("declared, scale, limit", NUMERIC_TYPES)
def test_exact_cast_truncates_rounds_or_rejects_numbers(
    spark, declared, scale, limit, rounding
):
    texts = [*generate_number_literals(), *INVALID_JSON_NUMBERS, "-"]
    cast_expr = exact_cast(
        normalize_number("text"), declared, round_decimals=rounding == ROUND_HALF_UP
    )
    assert evaluate_expression(spark, texts, cast_expr) == {
        t: expected_numeric_cast(t, scale, limit, rounding) for t in texts
    }


def test_plain_and_tagged_parsing_return_same_values(spark):
    columns = {f"n{i}": data_type for i, (data_type, _, _) in enumerate(NUMERIC_TYPES)}
    spec = TableSpec("numbers", {**columns, "spelling": "string"})
    expected = {}
    for number, quote in itertools.product(generate_number_literals(), ["", '"']):
        values = [
            expected_numeric_cast(number, scale, limit)
            for _, scale, limit in NUMERIC_TYPES
        ]
        members = ",".join(f'"{column}":{quote}{number}{quote}' for column in columns)
        expected["{" + members + "}"] = (*values, None)
        expected[f'{{"spelling":{quote}{number}{quote}}}'] = (
            None,
            None,
            None,
            None,
            number,
        )
    lines_df = create_df_from_tuples(
        spark, "text string", [(text,) for text in expected]
    )
    rows = extract_columns(
        lines_df, "text", spec, mapping_by_name(spec), keep=["text"]
    ).collect()
    assert {row.text: row[1:6] for row in rows} == expected


def test_string_columns_preserve_strings_and_numeric_literals(spark):
    strings = ["", "true", "{}", " 7 ", "0", '"Infinity"', "a\n[b", "🎵" * 255]
    numbers = ["1.50", "1e3", "-0"]
    values = [*map(json.dumps, strings), *numbers, "null"]
    rows = parse_lines(spark, [f'{{"userId":{value}}}' for value in values])
    assert [row.userid for row in rows] == [*strings, *numbers, None]
    assert {row.reason for row in rows} == {None}


def test_first_invalid_column_determines_rejection_reason(spark):
    cases = {
        '{"ts":"soon","gender":"FM"}': ("too_long", "gender"),
        '{"gender":10}': ("too_long", "gender"),
        '{"song":"' + "x" * 255 + ' "}': ("too_long", "song"),
        '{"song":["x"],"userId":true}': ("bad_value", "song"),
        '{"length":""}': ("bad_value", "length"),
        '{"status":200.5}': ("bad_value", "status"),
        '{"status":true,"status":"200","userid":[]}': (None, None),
        '{"status":200': ("json", None),
    }
    actual = [(row.reason, row.column_name) for row in parse_lines(spark, list(cases))]
    assert actual == list(cases.values())
    assert parse_lines(spark, ["{"], path="events.json")[0].reason == "file_name"


def test_mapping_is_positional_case_sensitive_and_may_be_partial(spark):
    json_paths = {
        1: "$['k']",
        2: "$['K']",
        3: "$['k']",
        6: "$['event_day']",
        8: "$.*",
        19: "$['k']",
    }
    mapping = mapping_by_position(json_paths.items(), LOG_DATA)
    (row,) = parse_lines(
        spark, ['{"k":"lower","K":"upper","event_day":9,"song":"x"}'], mapping
    )
    assert (row.artist, row.auth, row.firstname, row.lastname) == (
        "lower",
        "upper",
        "lower",
        "02",
    )
    assert (row.level, row.song, row.reason) == (None, None, None)
    assert mapping_from_file(spark, str(MAPPING_FILE), LOG_DATA) == MAPPING


def test_one_key_can_map_to_string_and_numeric_columns(spark):
    (row,) = parse_lines(spark, ['{"k":7.0}'], {"userid": "k", "status": "k"})
    assert (row.userid, row.status, row.reason) == ("7.0", 7, None)


def test_key_drift_counts_duplicate_key_once_using_last_value(spark):
    lines_df = create_event_lines_df(
        spark, {"a-b-c.json": ['{"ts":1,"ts":"1","TS":null}', "{}"]}
    )
    assert to_multiset(
        raw_key_drift(lines_df, create_df(spark, SONG_FILES, []), MAPPING)
    ) == to_multiset(
        [
            ("events", "ts", "string", 1, 0.5, True),
            ("events", "TS", "null", 1, 0.5, False),
        ]
    )

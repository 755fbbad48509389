"""Test strict JSON and ISO 8601 decoding on synthetic payloads, most deliberately malformed."""

import itertools
import json
import random

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from gallerypulse.functions import strict_json
from gallerypulse.operators.decoding import FIELDS, payload_template, decode_payloads
from gallerypulse.plans.messages import decode_messages
from gallerypulse.plans.presses import parse_event_time
from tests.brute_force import get_json_types, parse_json_object, parse_timestamp
from tests.builders import make_data_folder, make_df, messages, payload
from tests.support import assert_same_rows

VALID_PAYLOAD = payload().decode()
FRAGMENTS = [
    *"{}[]:,\"\\ \t\n\r\x00\x01\x0b\x1f\x7f\ufeff\u2028$/'#-+.eE019é🦉",
    *(
        '""',
        ',""',
        '"]',
        "\\u0061",
        "\\u00",
        "\\u\u0130\u0130\u0130\u0130",
        '\\"',
        "\\x",
        "/**/",
    ),
    *(
        "NaN",
        "-NaN",
        "nan",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "INF",
        "true",
        "null",
        "1e5",
    ),
    *('"val":', '"val": 9,', '"at"', '"type": [1],', '"site": {"site": 1},'),
]
DOCUMENTS = [
    VALID_PAYLOAD,
    '{"at":"x","site":"2","val":-1,"type":0.0,"battery":-1.5E+3}',
    '{"note": "a \\"val\\": 9 \\\\", "\\u0076al": 1, "val" : [1, {"at": null}], "at": "\\n"}',
    ' [1, "two", {"three": false}] ',
    '"text"',
    "-0.0",
    "{}",
]


def mutate_text(rng: random.Random, text: str, fragments: list[str]) -> str:
    for _ in range(rng.choice([1, 1, 1, 2, 3])):
        start = rng.randrange(len(text) + 1)
        end = start + rng.choice([0, 0, 1, 2])
        text = text[:start] + rng.choice(["", *fragments]) + text[end:]
    return text


def assert_decodes_like_python(spark, folder, payloads):
    rows = decode_messages(
        spark, make_data_folder(folder, kiosk_messages=messages(*payloads))
    ).collect()
    types_expr = (
        f"transform(members, m -> array(m.name, {strict_json.token_kind('m.token')}))"
    )
    templates_df = make_df(spark, "payload BINARY", zip(payloads)).selectExpr(
        payload_template("payload")
    )
    members_df = templates_df.toDF("text").selectExpr(
        f"{strict_json.extract_members('text')} AS members"
    )
    all_members = members_df.selectExpr(types_expr).collect()
    for content, row, (members,) in zip(
        payloads, sorted(rows), all_members, strict=True
    ):
        document = parse_json_object(content)
        if isinstance(document, str):
            assert (*row[1:], members) == (
                document,
                None,
                None,
                None,
                None,
                None,
            ), content
            continue
        error = None if {"at", "site", "val"} <= document.keys() else "missing_field"
        expected = [get_json_types(document).get(field, "absent") for field in FIELDS]
        assert list(row[1:]) == [error, *expected], content
        assert dict(members) == get_json_types(document), content


def test_known_json_edge_cases(spark, tmp_path):
    suffixes = (
        " x",
        "] x",
        ",",
        ',""',
        ',""]',
        ',""] x',
        VALID_PAYLOAD,
        f",{VALID_PAYLOAD}",
        "\n",
        "\x00",
    )
    values = (
        "01",
        "1.",
        ".5",
        "-",
        "+1",
        "1e",
        "-0",
        "1E400",
        "9" * 2000,
        "3.0",
        "truex",
        "''",
    )
    texts = [VALID_PAYLOAD + suffix for suffix in suffixes] + [
        f'{{"val": {value}}}' for value in values
    ]
    texts += [f'{{"val": [{value}]}}' for value in values] + list(values) + DOCUMENTS
    texts += [
        "",
        " ",
        '""',
        '"{"',
        "{1: 2}",
        "{true: 2}",
        '{"a": 1,}',
        "[1,]",
        "\ufeff" + VALID_PAYLOAD,
    ]
    invalid_utf8 = [
        b"\xff\xfe\x00",
        b'{"a": "\xc0\xaf"}',
        b'{"a": "\xed\xa0\x80"}',
        b'{"a": "\xe9"}',
    ]
    assert_decodes_like_python(
        spark, tmp_path, [None, *invalid_utf8, *map(str.encode, texts)]
    )


def test_large_and_deeply_nested_payloads_are_fully_parsed(spark, tmp_path):
    payloads = [
        json.dumps({"log": "word " * 40_000, "val": 1}),
        json.dumps({"log": '\n"é' * 40_000, "val": 1}),
        json.dumps({"log": list(range(40_000)), "val": 1}),
        json.dumps({f"k{n}": n for n in range(20_000)} | {"val": 1}),
        json.dumps({"k" * 70_000: [], "val": 1}),
        '{"val": ' + "[" * 1500 + "]" * 1500 + "}",
        '{"log": "' + '\\"' * 40_000,
        '{"a": 1' + " " * 200_000 + "x}",
    ]
    assert_decodes_like_python(spark, tmp_path, [text.encode() for text in payloads])


def test_fuzzed_documents(spark, tmp_path):
    rng = random.Random(0)
    payloads = [
        mutate_text(rng, rng.choice(DOCUMENTS), FRAGMENTS).encode()
        for _ in range(20_000)
    ]
    assert_decodes_like_python(spark, tmp_path, payloads)


def test_fast_path_matches_general_parser(spark):
    rng = random.Random(0)
    seed_texts = [
        '{"at": "2024-02-29T18:15:00.1234567-17:59", "site": "10", "val": -1, "type": 1}',
        '{"vale":"2.7","at":"1969-12-31T00:00:59,5Z","site":0,"val":0,"ate":-0.85,"types":1}',
        '{"at": "0001-01-10T23:50:00", "site": 5, "val": 4}',
    ]
    texts = [
        mutate_text(rng, rng.choice(seed_texts), [*'0123689-+:.,"Z '])
        for _ in range(20_000)
    ]

    def decode_with_prefix(prefix: str):
        rows = enumerate((prefix + text).encode() for text in texts)
        decoded_df = decode_payloads(make_df(spark, "id INT, payload BINARY", rows))
        return decoded_df.selectExpr("* EXCEPT (payload, reading)", "reading.clock")

    # A leading space bypasses the fast path without changing the JSON value.
    assert_same_rows(decode_with_prefix(""), decode_with_prefix(" "))


def test_generated_documents(spark, tmp_path):
    keys = st.sampled_from(FIELDS) | st.text(max_size=3)
    scalars = (
        st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=5)
    )
    values = st.recursive(
        scalars,
        lambda inner: st.lists(inner) | st.dictionaries(keys, inner),
        max_leaves=5,
    )
    documents = st.dictionaries(keys, values, max_size=5) | values
    payloads = []

    @settings(
        max_examples=400,
        database=None,
        phases=[Phase.generate],
        suppress_health_check=HealthCheck,
    )
    @given(documents, st.booleans(), st.sampled_from([None, 1]))
    def collect_payloads(document, ensure_ascii, indent):
        payloads.append(
            json.dumps(document, ensure_ascii=ensure_ascii, indent=indent).encode()
        )

    collect_payloads()
    assert_decodes_like_python(spark, tmp_path, payloads)


def parse_timestamps(spark, folder, texts):
    presses = [
        (batch_id, text, None, None, None) for batch_id, text in enumerate(texts)
    ]
    parsed_df = parse_event_time(
        spark, make_data_folder(folder, button_presses=presses)
    )
    rows = (
        parsed_df.orderBy("batch_id")
        .selectExpr("unix_micros(time_at)", "wall_time")
        .collect()
    )
    return [None if tuple(row) == (None, None) else tuple(row) for row in rows]


def test_equivalent_timestamp_formats_parse_to_same_instant(spark, tmp_path):
    texts = [
        "2024-01-01T10:00:00",
        "2024-01-01 10",
        "20240101T1000Z",
        "2024-W01-1T10:00:00,0000009",
        "2024W01🦉100000",
        "2024-W01-11:00+01",
        "2023-12-31T16:00-18:00",
        "2024-01-01T11:02:03+010203",
    ]
    assert {micros for micros, _ in parse_timestamps(spark, tmp_path, texts)} == {
        1_704_103_200_000_000
    }


@pytest.mark.parametrize("damaged", [False, True])
def test_timestamp_parsing_matches_python(spark, tmp_path, damaged):
    dates = """2024-02-29 2025-02-29 20250304 2025-0304 0000-01-01 0001-01-01 9999-12-31 1582-10-10
        2020-W53-7 2021-W53-1 2025-W00 2025W101 2025W10 2025-W10-8 2025-W101 9999-W52-5 9999-W52-6
        0001-W01-1 2025-13-01 2025-1-1 2025 1969-12-31""".split()
    times = [
        "",
        "T",
        *"T10 T1030 T10:30 T10:3059 T103059.5 T23:59:59.9999999 T24:00:00".split(),
    ]
    times += "T10:60:00 T10:00:60 T10:30.5 T10:00:00. T00:00:00 _10:00:00,25 510:00:00".split()
    offsets = [
        "",
        *"Z z +01 -0130 +18:00 -18:00:01 +19:00 +05:60 +1:00 +01:00:00.5 UTC".split(),
    ]
    texts = ["".join(parts) for parts in itertools.product(dates, times, offsets)]
    if damaged:
        rng = random.Random(0)
        valid_texts = [text for text in texts if parse_timestamp(text)]
        texts = [
            mutate_text(rng, rng.choice(valid_texts), [*"0159-:.,+TWZ \n２"])
            for _ in range(10_000)
        ]
    for text, actual in zip(
        texts, parse_timestamps(spark, tmp_path, texts), strict=True
    ):
        assert actual == parse_timestamp(text), text


def test_extract_raw_member_returns_last_top_level_value(spark):
    rng = random.Random(0)
    nested = '{"x": {"val": 1}, "val": [{"val": "}, "}, [2, 3]] , "y": "\\"val\\": 4"}'
    originals = [*DOCUMENTS, nested, '{"val": {"a": [1]}, "\\u0076al": " x " }']
    texts = originals + [
        mutate_text(rng, rng.choice(originals), FRAGMENTS) for _ in range(5_000)
    ]
    objects = [
        (text,) for text in texts if isinstance(parse_json_object(text.encode()), dict)
    ]
    value_expr = strict_json.extract_raw_member("text", "'val'")
    for text, actual in (
        make_df(spark, "text STRING", objects).selectExpr("text", value_expr).collect()
    ):
        document = json.loads(text)
        assert (actual is not None) == ("val" in document)
        assert repr(json.loads(actual or "null")) == repr(document.get("val"))

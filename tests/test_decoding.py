"""Test strict JSON decoding. The malformed payloads are synthetic."""

import json
import random
from datetime import UTC, datetime

import pyarrow as pa

from hirestream.operators.decoding import decode_json
from hirestream.schemas import (
    DOUBLE,
    INT,
    PROFILE_RESPONSE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from hirestream.sources.profiles import parse_profiles
from tests.compare import collect_sorted

SCHEMA = build_schema(name=STRING, n=INT, x=DOUBLE, at=TIMESTAMP)


def decode(spark, payloads, column):
    encoded = [text.encode() if isinstance(text, str) else text for text in payloads]
    df = spark.createDataFrame(pa.table({"payload": pa.array(encoded, pa.binary())}))
    values = (
        decode_json(df, "payload", SCHEMA, flag_mistyped=True)
        .toArrow()[column]
        .to_pylist()
    )
    return dict(zip(payloads, values, strict=True))


def decode_field(spark, name, literals):
    values = decode(
        spark, [f'{{"{name}": {literal}}}' for literal in literals], name
    ).values()
    return dict(zip(literals, values, strict=True))


def test_payload_must_be_single_complete_json_object(spark):
    valid = ["{}", ' {"n": 1}\n', '{"other": [1, {"n": 2}]}', '{"n": "text"}']
    invalid = [
        None,
        "",
        "null",
        "5",
        "[]",
        '[{"n": 1}]',
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1},{"n": 2}',
    ]
    invalid += [
        "{'n': 1}",
        '{"n": 1,}',
        '{"x": NaN}',
        '{"n": 1}]}',
        b'{"name": "\xff"}',
    ]
    invalid += [
        '{"n":1}],"x":[1',
        '{"n":1}],"end":"x"} junk',
        '{"n":1},{}],"x":[{}',
        '{}],"body":[{"n":1}',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert decode(spark, expected, "is_object") == expected
    assert set(decode(spark, invalid, "n").values()) == {None}


def test_int_fields_accept_only_in_range_integer_literals(spark):
    expected = {"85": 85, "-2147483648": -(2**31), '1, "n": 2': 2, '"x", "n": 2': 2}
    expected |= dict.fromkeys(
        ['"85"', "85.5", "85.0", "1e2", "2147483648", "true", "[1]", '1, "n": "x"']
    )
    assert decode_field(spark, "n", expected) == expected


def test_double_fields_accept_only_numeric_literals(spark):
    expected = {"4": 4.0, "0.1": 0.1, "1e-3": 0.001, '"4"': None}
    expected |= {'45.123456789012345, "n": "x"': 45.123456789012345}
    assert decode_field(spark, "x", expected) == expected


def test_string_fields_accept_only_strings_and_numbers(spark):
    expected = {
        r'"é\n😀"': "é\n😀",
        '""': "",
        "12": "12",
        '"true"': "true",
        '"[1]"': "[1]",
    }
    expected |= {
        literal: literal for literal in ("12345678.5", "1.50", "1e2", "-0", "1e999")
    }
    expected |= {
        r'"5 \"n\": \\", "n": "x"': '5 "n": \\',
        '"' + r"\n" * 20_000 + '", "n": "x"': "\n" * 20_000,
    }
    expected |= dict.fromkeys(["true", "[1]", '{"a": 1}', '"a", "name": null'])
    assert decode_field(spark, "name", expected) == expected


def test_timestamp_fields_accept_iso_strings_or_epoch_seconds(spark):
    timestamp = datetime(2025, 2, 3, 10, tzinfo=UTC)
    time_suffixes = ["T10:00:00Z", "T10:00:00", "T10:00", "T10:00Z"]
    time_suffixes += ["T12:00:00+02:00", "T08:30:00-0130", "T11:00+01"]
    expected = {f'"2025-02-03{suffix}"': timestamp for suffix in time_suffixes}
    expected |= {
        '"2025-02-03"': timestamp.replace(hour=0),
        '"2025-02-03T10:00:00.123456Z"': timestamp.replace(microsecond=123456),
        "1738576800": timestamp,
        '"20250203T100000Z"': timestamp,
        '"20250203T1130+0130"': timestamp,
        '"2025-02-03T10:00:00,5Z"': timestamp.replace(microsecond=500000),
    }
    invalid = ['"1738576800"', "1738576800.5", "9" * 18, '"2025"', '"10:00"', '"now"']
    expected |= dict.fromkeys([*invalid, '"2025-02-30T10:00:00Z"'])
    assert decode_field(spark, "at", expected) == expected


def test_type_mismatch_is_flagged_without_affecting_other_fields(spark):
    expected = {
        '{"n": "1", "name": "a"}': True,
        '{"n": {"deep": [1]}, "name": "a"}': True,
        '{"n": {"k": 1, "k": 2}, "name": "a"}': True,
        '{"n": 1, "n": {"deep": {"k": 1, "k": 2}, "n": 2}, "name": "a"}': True,
        '{"at": "20250203T101112Z", "name": "a"}': False,
        '{"at": "last spring", "name": "a"}': True,
        '{"n": null, "at": null, "N": "x", "name": "a"}': False,
        '{"n": "1", "n": 1, "name": "a"}': False,
    }
    assert decode(spark, expected, "is_mistyped") == expected
    assert set(decode(spark, expected, "name").values()) == {"a"}


def test_decoding_matches_stdlib_json_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    payloads = set()
    fragments = ['}],"x":[{', '}],"end":""}', "},{", ',"n":{"n":1,"n":2}', ',"n":3']
    for _ in range(4000):
        text = list(
            '{"name": "a\\"b", "n": "x", "more": [1, {"n": 2}], "n": 15, "x": true}'
        )
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text))
            text[offset : offset + rng.randint(0, 2)] = rng.choice(
                ["", *'{}[]",:\\ 1\t', *fragments]
            )
        payloads.add("".join(text))

    def try_parse_json(text):
        try:
            return json.loads(text)
        except ValueError:
            return None

    objects = {
        text: value
        for text in payloads
        if isinstance(value := try_parse_json(text), dict)
    }
    assert decode(spark, payloads, "is_object") == {
        text: text in objects for text in payloads
    }
    numbers = {text: value.get("n") for text, value in objects.items()}
    assert decode(spark, objects, "n") == {
        text: n if type(n) is int else None for text, n in numbers.items()
    }


def test_profile_uses_last_value_of_duplicate_key(spark):
    profile = '{"dob": {"age": 1, "age": 2}, "nat": "A", "nat": "B", "name": 5, "registered": {"date": 0}}'
    body = f'{{"results": [], "results": [{profile}]}}'
    profiles_df = parse_profiles(
        spark.createDataFrame([(1, None, 200, body)], PROFILE_RESPONSE)
    )
    fields_df = profiles_df.selectExpr(
        "age", "nationality", "full_name", "unix_seconds(registered_at)"
    )
    assert collect_sorted(fields_df) == [(2, "B", None, 0)]


def test_profile_string_field_preserves_numeric_literal(spark):
    literals = ["12345678.5", "1.50", "1e2", "-2E-3", "-0", "0", "1e999", "12"]
    other_fields = r'"nat": "n\"s\\", "email": "n1", "dob": {"age": 3}, "registered": {"date": 5}, "x": [1.0, "s", true]'
    bodies = [
        f'{{"results": [{{"phone": {literal}, {other_fields}}}, 2.5]}}'
        for literal in literals
    ]
    profiles_df = parse_profiles(
        spark.createDataFrame(
            [(1, None, 200, body) for body in bodies], PROFILE_RESPONSE
        )
    )
    fields_df = profiles_df.selectExpr(
        "phone", "nationality", "email", "age", "unix_seconds(registered_at)"
    )
    assert set(collect_sorted(fields_df)) == {
        (literal, 'n"s\\', "n1", 3, 5) for literal in literals
    }


def test_duplicate_key_of_different_type_overrides_earlier_value(spark):
    expected = {
        '{"results": [{"nat": "A"}], "results": 5}': (None, None, None, "no_results"),
        '{"results": 5, "results": [{"nat": "A"}]}': (None, "A", 1, None),
        '{"results": [{"dob": {"age": 3}, "dob": 7, "nat": "A"}]}': (
            None,
            "A",
            1,
            None,
        ),
        '{"results": [{"dob": {"age": 3}, "dob": [{"age": 4}]}]}': (
            None,
            None,
            1,
            None,
        ),
        '{"results": [{"dob": 7, "dob": {"age": 3, "age": 4}}]}': (4, None, 1, None),
        r'{"results": [{"dob": "{\"age\": 3}", "nat": "A"}, 1]}': (None, "A", 2, None),
        '{"results": ["{}", {"k": 1, "k": 2}]}': (None, None, 2, "empty_results"),
    }
    profiles_df = parse_profiles(
        spark.createDataFrame(
            [(1, None, 200, body) for body in expected], PROFILE_RESPONSE
        )
    )
    actual = collect_sorted(
        profiles_df, "body", "age", "nationality", "result_count", "reason"
    )
    assert {row[0]: row[1:] for row in actual} == expected

"""Tests for mapping to the five-column envelope, timetoken validation and strict JSON parsing."""

import json
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, make_df, parse_utc_timestamp, records, timetoken
from tidewire.functions.strict_json import with_json_object
from tidewire.operators.envelope import (
    check_envelope,
    parse_json_lines,
    to_envelope,
    with_event_time,
)
from tidewire.schemas import ENVELOPE


def test_fills_missing_columns_with_null_and_drops_extra_columns(spark):
    envelopes_df = to_envelope(
        make_df(spark, "extra int, timetoken int, payload string", [(1, 5, " x ")])
    )
    assert envelopes_df.dtypes == [
        (name, "bigint" if name == "timetoken" else "string") for name in ENVELOPE
    ]
    assert to_multiset(envelopes_df) == to_multiset([(None, 5, None, " x ", None)])


@pytest.mark.parametrize(
    ("mapping", "error"),
    [
        ({"channel": "a"}, ValueError),
        ({"timetoken": "a", "topic": "a"}, ValueError),
        ({"timetoken": "b"}, TypeError),
    ],
)
def test_rejects_invalid_column_mappings(spark, mapping, error):
    with pytest.raises(error):
        to_envelope(make_df(spark, "a string, b double", []), mapping)


def test_timestamps_are_read_as_utc_regardless_of_session_time_zone(any_session):
    pacific_dst_gap_time = "2025-03-09T02:30:00.000001"
    df = any_session.sql(
        f"SELECT TIMESTAMP_NTZ '{pacific_dst_gap_time}' AS wall, TIMESTAMP_LTZ '{pacific_dst_gap_time}Z' AS zoned"
    )
    for column in df.columns:
        assert to_envelope(df, {"timetoken": column}).first().timetoken == timetoken(
            pacific_dst_gap_time
        )


def test_invalid_timetokens_follow_error_mode(spark):
    raw_df = make_df(
        spark,
        "timetoken string",
        [("17000000000000001",), (None,), ("n/a",), (" 5",), ("5.0",), ("9" * 19,)],
    )
    assert to_multiset(check_envelope(raw_df, "flag")) == to_multiset(
        [
            (17000000000000001, None),
            (None, "missing_timetoken"),
            *[(None, "invalid_timetoken")] * 4,
        ]
    )
    assert to_multiset(check_envelope(raw_df, "drop")) == to_multiset(
        [(17000000000000001,)]
    )
    with pytest.raises(Exception, match="bad message: (missing|invalid)_timetoken"):
        check_envelope(raw_df, "fail").count()
    with pytest.raises(ValueError, match="mode"):
        check_envelope(raw_df, "ignore")


def test_event_time_floors_timetoken_to_microseconds(any_session):
    timetoken_rows = [(17409600000000009,), (17409599999999999,), (-1,)]
    assert to_multiset(
        with_event_time(make_df(any_session, "timetoken bigint", timetoken_rows))
    ) == to_multiset(
        [
            (17409600000000009, parse_utc_timestamp("2025-03-03"), date(2025, 3, 3)),
            (
                17409599999999999,
                parse_utc_timestamp("2025-03-02T23:59:59.999999"),
                date(2025, 3, 2),
            ),
            (-1, parse_utc_timestamp("1969-12-31T23:59:59.999999"), date(1969, 12, 31)),
        ]
    )


def test_parses_line_with_duplicate_json_keys(spark):
    line = '{"timestamp":5,"timestamp":5,"meta":{"a":1,"a":2},"payload":{"z":1,"a":[true]}}'
    parsed_row = parse_json_lines(make_df(spark, "line string", [(line,)])).first()
    assert (parsed_row.timetoken, parsed_row.payload, parsed_row.error) == (
        5,
        '{"z":1,"a":[true]}',
        None,
    )


def test_non_string_json_values_preserve_numeric_precision(spark):
    payloads = [
        '{"amt":12345678901234567.89,"p":1.10}',
        "0.1234567890123456789012",
        "1e400",
        "true",
    ]
    payloads.append('["a ]\\" ",-0.0]')
    lines = [
        (f'{{ "x": "}}", "timestamp": 1, "payload" : {payload} }}',)
        for payload in payloads
    ]
    lines += [
        ('{"timestamp":1,"p\\u0061yload":[1.50, 2]}',),
        ('{"timestamp":1,"channel":1.0,"payload":"1.0"}',),
    ]
    parsed_df = parse_json_lines(make_df(spark, "line string", lines))
    assert [row["payload"] for row in records(parsed_df)] == [
        *payloads,
        "[1.50,2]",
        "1.0",
    ]


def is_strict_object(text: str) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("members", [None, {"a": "string"}, {"a": "variant"}])
def test_accepts_only_strict_json_objects(spark, members):
    # Synthetic malformed JSON: known edge cases, followed by random mutations of a valid object.
    texts = [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":1}x',
        '{"a":1},{"b":2}',
        '{"a":1}]}',
        "﻿{}",
    ]
    texts += [
        '{"a":1}],"items":[{"b":2}',
        '{"a":1},{"_guard":"0"}]}',
        '{"a":"\t"}',
        "{a:1}",
        '{"a":1/**/}',
        "{}\x0c",
    ]
    rng = Random(0)
    valid_json = ' {"a":-1.5e3,"bb":[true,null,{"ccc":"x\\n\\u00e9"}],"dddd":"é"} '
    for _ in range(3000):
        position = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:position]
            + rng.choice(["", *"{}[]\",:\\0.e+- \n'x"])
            + valid_json[position + rng.randrange(2) :]
        )
    parsed_df = with_json_object(
        make_df(spark, "text string", [(text,) for text in texts]),
        F.col("text"),
        members,
    )
    results = records(
        parsed_df.select("text", F.col("json").isNotNull().alias("accepted"))
    )
    assert [
        row["text"]
        for row in results
        if row["accepted"] != is_strict_object(row["text"])
    ] == []

"""Compare the JSON operators with Python's parser on synthetic, often malformed, payloads."""

import json
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit, unix_millis, unix_seconds

from smeltery.functions.times import event_time, julian_to_timestamp, utc_hour
from smeltery.operators.payloads import Payload
from smeltery.sources.messages import MESSAGE_SCHEMA
from smeltery.storage import materialize
from tests.support import assert_rows_equal, get_executed_plan, create_df, rows_of

PAYLOAD = Payload("n bigint, `x y` double, s string")
EDGE_CASE_TEXTS = [
    *["", " \t\r\n", "\f", "\x00", "\u00a0", "\ufeff{}", "null", "42", '"{}"', "[]"],
    *['[{"n":1}]', "{}", ' {"n":1}\n', '{"n":1} x', '{"n":1}}', '{"n":1}{"n":2}'],
    *['{"n":1},{"n":2}', '{"n":1}]', '{"n":1,}', "{'n':1}", "{n:1}", '{"n":01}'],
    *['{"n":+1}', '{"n":1.}', '{"x y":NaN}', '{"x y":"NaN"}', '{"x y":"1.5"}'],
    *['{"n":1,"s":"a\nb"}', '{"n":1,"z":"\\q"}', '{"n":tru,"s":"a"}', '{"n":1,"s"'],
    *['{"n":5,"n":"5"}', '{"n":"x","n":5}', '{"n":5,"n":null}', '{"z":1,"z":[2]}'],
    *['{"n":1e3}', '{"n":1.0}', '{"n":""}', '{"n":[1]}', '{"n":{"n":1},"s":"}"}'],
    *[f'{{"n":{n}}}' for n in (2**63 - 1, 2**63, -(2**63), "9" * 2000)],
    *['{"N":1,"z":null}', '{"\\u006e":1}', '{"":0,":":":","a.b":"1:"}', '{"end":"1"}'],
]
EDGE_CASE_BODIES = [
    None,
    *map(str.encode, EDGE_CASE_TEXTS),
    b'{"s":true,"_corrupt_record":"x"}',
    b'{"s":{"a": [1, "b"]},"x y":12345678901234567890}',
    b'{"z": { "k" : [1.50, -0, 1E+2, "\\u00e9\\ud83d\\ude42\\/\\"\\\\\\n", "[1]", {}] } }',
    b'{"s":"\xff"}',
    *[
        b'{"s":%s}' % s
        for s in (b"1.50", b"-0", b"1e999", b'{"a":1e2}', b'"1.50"', b'"[a"')
    ],
    b'{"z":"' + b'long \\" ' * 20_000 + b'","n":1}',
]


class RawJsonNumber(str):
    """A JSON number that preserves its original text representation."""


def members(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        text = body.decode()
        parsed = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except (AttributeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def compact(value):
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def json_type(value):
    if isinstance(value, RawJsonNumber):
        return "decimal" if set(value) & set(".eE") else "integer"
    return {bool: "boolean", str: "string", list: "array", dict: "object"}.get(
        type(value), "null"
    )


def coerce_field(name, value):
    if name == "n":
        is_bigint = json_type(value) == "integer" and -(2**63) <= int(value) < 2**63
        return int(value) if is_bigint else None
    if name == "x y":
        return float(value) if isinstance(value, RawJsonNumber) else None
    return value if json_type(value) in ("null", "string") else compact(value)


def find_type_mismatches(record):
    field_names = PAYLOAD.schema.names
    return [
        n
        for n in field_names
        if record.get(n) is not None and coerce_field(n, record[n]) is None
    ]


def generate_random_bodies(count):
    rng = random.Random(7)
    names = ["n", "x y", "s", "z", "N"]
    values = ["1", "-7", "2.5", "null", "true"]
    values += ['"5"', '""', '"a:\\"}"', "[]", '{"n":[1,{"s":"}"}]}']
    for _ in range(count):
        pairs = [
            f'"{rng.choice(names)}" : {rng.choice(values)}'
            for _ in range(rng.randint(0, 4))
        ]
        text = "{" + ",".join(pairs) + "}"
        if rng.random() < 0.5:
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ x'])
                + text[pos + rng.randint(0, 2) :]
            )
        yield text.encode()


BODIES = [*EDGE_CASE_BODIES, *generate_random_bodies(4_000)]


@pytest.fixture(scope="module")
def messages(spark):
    timestamp = datetime(2025, 3, 1, tzinfo=UTC)
    rows = [
        (None, body, "t", 0, offset, timestamp, 0) for offset, body in enumerate(BODIES)
    ]
    return materialize(create_df(spark, MESSAGE_SCHEMA, *rows), "bodies")


def test_body_classification_and_parsing_match_strict_parser(messages):
    parsed_rows = PAYLOAD.parse(messages).orderBy("msg_offset").collect()
    for body, row in zip(BODIES, parsed_rows, strict=True):
        record = members(body)
        if not (body or b"").strip(b" \t\r\n"):
            expected = "blank", None
        elif record is None:
            expected = "broken", (None, None, None)
        else:
            values = tuple(
                coerce_field(name, record.get(name)) for name in PAYLOAD.schema.names
            )
            expected = "mistyped" if find_type_mismatches(record) else "sound", values
        assert (row.body_kind, row.parsed_records) == expected, body


def test_rescued_data_preserves_undeclared_and_mistyped_fields(messages):
    expected = Counter(
        (
            offset,
            name,
            "wrong_type" if name in find_type_mismatches(record) else "undeclared",
            compact(value),
        )
        for offset, record in enumerate(map(members, BODIES))
        for name, value in (record or {}).items()
        if name not in PAYLOAD.schema.names or name in find_type_mismatches(record)
    )
    bronze_df = PAYLOAD.to_bronze_with_rescue(messages).select(
        "msg_offset", "_rescued_data"
    )
    assert rows_of(PAYLOAD.rescued_values(bronze_df)) == expected
    assert bronze_df.dropna().count() == len({offset for offset, *_ in expected})


def test_field_profiling_counts_last_value_of_duplicate_keys(messages):
    expected = Counter(
        (name, json_type(value), name in PAYLOAD.schema.names)
        for record in map(members, BODIES)
        for name, value in (record or {}).items()
    )
    assert {
        row[:3]: row.messages for row in PAYLOAD.census(messages).collect()
    } == expected


def test_field_filters_do_not_duplicate_json_parsing(messages):
    parsed_df = PAYLOAD.fields(messages, "n", "s")
    filtered_df = parsed_df.filter("n > 0 AND n < 9 AND s IS NOT NULL")
    assert get_executed_plan(filtered_df).count("from_json") == get_executed_plan(
        parsed_df
    ).count("from_json")


def test_to_bronze_adds_event_timestamp_only_when_time_field_is_set(messages):
    assert (
        "iot_event_timestamp"
        in Payload("n bigint", clock="n").to_bronze(messages).columns
    )
    columns = set(PAYLOAD.to_bronze(messages).columns)
    assert not {"iot_event_timestamp", "msg_key", "msg_value"} & columns


def test_event_time_truncates_toward_zero_within_years_1_to_9999(spark):
    min_ms = -62_135_596_800_000
    max_ms = 253_402_300_799_999
    cases = {1999: 1000, -1: 0, -1999: -1000, min_ms: min_ms, max_ms: max_ms - 999}
    cases |= dict.fromkeys([min_ms - 1, max_ms + 1, 2**63 - 1, -(2**63), None])
    df = create_df(spark, "clock bigint", *[(ms,) for ms in cases])
    epoch_ms = col("clock")
    assert (
        dict(df.select(epoch_ms, unix_millis(event_time(epoch_ms))).collect()) == cases
    )
    timestamp_with_ms = event_time(lit(-1), keep_milliseconds=True)
    result_df = spark.range(1).select(
        unix_millis(timestamp_with_ms), unix_seconds(utc_hour(timestamp_with_ms))
    )
    assert_rows_equal(result_df, (-1, -3600))


def test_julian_to_timestamp_returns_null_for_out_of_range_days(spark):
    rows = [(2460677, 61), (2**31 - 1, 0), (0, 0), (2460677, None)]
    df = create_df(spark, "day int, second int", *rows)
    result_df = df.select(unix_seconds(julian_to_timestamp(col("day"), col("second"))))
    assert_rows_equal(result_df, (1_735_689_661,), *[(None,)] * 3)


def test_parse_accepts_deep_nesting_and_replaces_invalid_utf8(spark):
    nested_body = b'{"n":1,"z":' + b"[" * 50_000 + b"]" * 50_000 + b"}"
    df = create_df(spark, "msg_value binary", (nested_body,), (b'{"s":"a\xffb"}',))
    parsed_df = Payload("n bigint, s string", replace_invalid_bytes=True).parse(df)
    expected = [("sound", 1, None), ("sound", None, "a\ufffdb")]
    assert_rows_equal(parsed_df.select("body_kind", "parsed_records.*"), *expected)

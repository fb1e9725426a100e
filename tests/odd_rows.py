"""Synthetic edge-case rows for the jobs: nulls, duplicates, boundary values and corrupt content."""

import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from math import inf, nan

import pyarrow as pa

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    " a",
    "a ",
    "a\t",
    "NULL",
    'a,"b"\\',
    "a\r\nb",
    "é🙂",
    "x" * 300,
]
EDGE_CASE_BINARY_VALUES = [b"", b"PK\x03\x04", b"\xffa_BRONZE\r\r\n\xe2\x82"]
EDGE_CASE_TIMESTAMPS = [
    # Avoid the last second before the Unix epoch: ORC cannot store its fractional part.
    datetime(1969, 12, 31, 23, 59, 58, 999_999, UTC),
    datetime(2025, 3, 7, 23, 59, 59, 999_999, UTC),
    datetime(2025, 3, 8, tzinfo=UTC),
    datetime(2025, 3, 13, tzinfo=UTC),
    datetime(2200, 1, 1, tzinfo=UTC),
]
EDGE_CASE_EPOCH_MILLIS = [
    None,
    -1,
    0,
    1_741_000_000_999,
    253_402_300_800_000,
    2**63 - 1,
    -(2**63),
    "5",
    1.5,
]
INVALID_BODIES = [
    None,
    b"",
    b" \n",
    b"null",
    b"[{}]",
    b'{"temp":',
    b"{} {}",
    b"\xff{}",
    b"{}",
]


def generate_edge_case_rows(table_name, schema):
    """Generate raw table rows that satisfy only the constraints its jobs rely on, such as unique IDs."""
    rng = random.Random(table_name)
    rows = [
        {f.name: rng.choice([None, *_values(f.type)]) for f in schema}
        for _ in range(60)
    ]
    rows += [*rows[:5], *[dict.fromkeys(schema.names)] * 2]
    rows = [
        {**row, **RAW_TABLE_GENERATORS[table_name](rng, number)}
        for number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows, schema)


def _values(data_type):
    if pa.types.is_integer(data_type):
        limit = 2 ** (data_type.bit_width - 1)
        return [-limit, -1, 51, limit - 1]
    if pa.types.is_decimal(data_type):
        max_value = Decimal(10**data_type.precision - 1).scaleb(-data_type.scale)
        return [-max_value, Decimal(-50).scaleb(-data_type.scale), max_value]
    if pa.types.is_floating(data_type):
        return [nan, inf, -inf, -0.25, 1.45]
    if pa.types.is_timestamp(data_type):
        return EDGE_CASE_TIMESTAMPS
    if pa.types.is_date(data_type):
        return [date.min, date(1582, 10, 10), date.max]
    return (
        EDGE_CASE_STRINGS if pa.types.is_string(data_type) else EDGE_CASE_BINARY_VALUES
    )


def _make_message(rng, number, fields):
    body = {
        name: rng.choice(values)
        for name, values in fields.items()
        if rng.random() < 0.9
    }
    return {
        "msg_value": (
            INVALID_BODIES[number]
            if number < len(INVALID_BODIES)
            else json.dumps(body).encode()
        ),
        "msg_partition": 2**31 - 1 - number % 2,
        "msg_offset": number**10,
        "msg_timestamp": rng.choice(EDGE_CASE_TIMESTAMPS),
        "timestamp_type": 0,
    }


def _make_sensor_message(rng, number):
    numeric_values = [None, -1, 2**63 - 1, "7", True]
    fields = dict.fromkeys(
        ["device_id", "c02_level", "battery_level", "temp", "Temp"], numeric_values
    )
    fields |= dict.fromkeys(
        ["cn", "cca3", "lcd", "firmware"], [None, 7, *EDGE_CASE_STRINGS]
    )
    return _make_message(
        rng,
        number - 1,
        {**fields, "humidity": [-1, 0, "0"], "timestamp": EDGE_CASE_EPOCH_MILLIS},
    )


def _make_weather_message(rng, number):
    fields = dict.fromkeys(["Country", "City", "Date"], [None, "", "a", "A"])
    fields |= dict.fromkeys(
        ["Humidity", "Wind Speed", "UV Index"], [None, 2**63 - 1, 0.5, [1]]
    )
    return _make_message(rng, number - 1, fields)


def _make_workspace_object(rng, number):
    """Build a workspace object. Random parent IDs produce cycles, orphans and non-folder parents."""
    is_root = number <= 3
    object_types = ["DIRECTORY", "REPO"] + (
        [] if is_root else ["NOTEBOOK", "NOTEBOOK", "notebook"]
    )
    return {
        "object_id": -number,
        "parent_id": (
            None if is_root else -rng.choice([number, number // 2, rng.randint(1, 80)])
        ),
        "object_name": "Users" if is_root else rng.choice(["a/b", *EDGE_CASE_STRINGS]),
        "object_type": rng.choice(object_types),
    }


def _make_upload(rng, number):
    return {
        "workbook_id": -number,
        "file_name": rng.choice(EDGE_CASE_STRINGS),
        "modified_at": rng.choice(EDGE_CASE_TIMESTAMPS),
        "content": rng.choice(_values(pa.binary())),
    }


def _no_overrides(rng, number):
    return {}


# Maps each raw table to a function returning column overrides for its nth random edge-case row.
RAW_TABLE_GENERATORS = {
    "sales_feed": _no_overrides,
    "catalog_sales": _no_overrides,
    "catalog_item": lambda rng, number: {
        "i_item_sk": -number,
        "i_item_id": rng.choice(EDGE_CASE_STRINGS),
    },
    "customer_feed": _no_overrides,
    "taxi_trips": _no_overrides,
    "sensor_messages": _make_sensor_message,
    "gateway_messages": _make_sensor_message,
    "weather_messages": _make_weather_message,
    "employee_workbooks": _make_upload,
    "workspace_objects": _make_workspace_object,
    "flower_samples": lambda rng, number: {
        "sample_id": -number,
        "species": rng.choice([None, 1]),
    },
}

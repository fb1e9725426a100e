import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from smeltery.errors import LoadWarning, SchemaError
from smeltery.functions.schemas import declared_lengths, parse_schema, merge_schemas
from smeltery.operators.conform import (
    conform,
    conform_leniently,
    length_violations,
    split_rejects,
)
from tests.support import assert_rows_equal, create_df


def test_conform_matches_reorders_casts_fills_and_drops_columns(spark):
    target_schema = "B string, note string, A bigint"
    with pytest.warns(LoadWarning, match="filled with null: note"):
        conformed_df = conform(
            create_df(spark, "a int, b int, extra int", (1, 2, 3)), target_schema
        )
    assert conformed_df.dtypes == [("B", "string"), ("note", "string"), ("A", "bigint")]
    assert_rows_equal(conformed_df, ("2", None, 1))
    assert_rows_equal(conform(conformed_df, target_schema), ("2", None, 1))


def test_conform_preserves_null_structs(spark):
    df = create_df(
        spark, "r struct<a: int, b: int>", ((1, 2),), ((None, None),), (None,)
    )
    with pytest.warns(LoadWarning, match="r.c"):
        conformed_df = conform(df, "r struct<B: double, c: string>")
    assert_rows_equal(conformed_df, ((2.0, None),), ((None, None),), (None,))


def test_casts_top_level_and_nested_timestamps_to_utc_dates(spark):
    post_epoch = datetime(2025, 1, 1, 23, 59, tzinfo=UTC)
    pre_epoch = datetime(1969, 12, 31, 23, tzinfo=UTC)
    df = create_df(
        spark, "at timestamp, r struct<at: timestamp>", (post_epoch, (pre_epoch,))
    )
    conformed_df = conform(df, "AT date, R struct<At: date>")
    assert_rows_equal(conformed_df, (date(2025, 1, 1), (date(1969, 12, 31),)))


def test_casts_doubles_to_decimals_using_shortest_representation(spark):
    cases = {0.15: "0.2", -0.25: "-0.3", 1.45: "1.5"}
    cases |= {2e23: "2e23", 2.82879384806159e17: "2.82879384806159e17"}
    df = create_df(
        spark, "x double", *[(x,) for x in [*cases, float("nan"), float("-inf")]]
    )
    expected = [(Decimal(text),) for text in cases.values()]
    assert_rows_equal(conform(df, "x decimal(38,1)"), *expected, (None,), (None,))
    with pytest.raises(PySparkException):
        conform(create_df(spark, "x double", (1e38,)), "x decimal(38,1)").collect()


@pytest.mark.parametrize(
    "declared", ["text int", "text date", "other int NOT NULL", "text nonsense"]
)
def test_rejects_unsafe_schemas_before_execution(spark, declared):
    with pytest.raises(SchemaError):
        conform(create_df(spark, "text string", ("1",)), declared)


def test_enforces_not_null_constraints_at_runtime(spark):
    target_schema = "a int NOT NULL, r struct<b: int NOT NULL>"
    assert_rows_equal(
        conform(create_df(spark, "a int, r struct<b: int>", (1, None)), target_schema),
        (1, None),
    )
    for row, field_path in [((None, None), "a"), ((1, (None,)), "r.b")]:
        with pytest.raises(PySparkException, match=f"{field_path} is required"):
            conform(
                create_df(spark, "a int, r struct<b: int>", row), target_schema
            ).collect()


def test_rejected_rows_preserve_original_values(spark):
    target_schema = "id bigint NOT NULL, balance decimal(7,2), age tinyint"
    valid_row = (1, Decimal("99999.9949"), -128)
    invalid_row = (None, Decimal("-99999.9950"), 128)
    df = create_df(
        spark,
        "id int, balance decimal(14,4), age int",
        valid_row,
        invalid_row,
        (2, None, None),
    )
    accepted_df, rejected_df = split_rejects(df, target_schema)
    assert_rows_equal(accepted_df, (1, Decimal("99999.99"), -128), (2, None, None))
    assert_rows_equal(rejected_df, (*invalid_row, "id,balance,age"))
    assert_rows_equal(
        conform_leniently(rejected_df, target_schema),
        (None, None, None, "id,balance,age"),
    )


def test_length_check_counts_code_points_excluding_trailing_spaces(spark):
    texts = ["ab   ", "é🙂", " ab", "ab\t", None]
    df = create_df(spark, "a string, b string", *[(text, None) for text in texts])
    assert_rows_equal(
        length_violations(df, "a char(2), b varchar(1)"),
        ("a", "char(2)", 4, 2, 3),
        ("b", "varchar(1)", 0, 0, None),
    )


def test_reads_declared_lengths_from_type_or_metadata(spark):
    varchar_metadata = {"__CHAR_VARCHAR_TYPE_STRING": "varchar(9)"}
    fields = [
        {"name": "a", "type": "char(4)"},
        {"name": "b", "type": "string", "nullable": True, "metadata": varchar_metadata},
    ]
    schema = parse_schema(json.dumps({"type": "struct", "fields": fields}))
    assert declared_lengths(schema) == {"a": 4, "b": 9}
    assert schema == parse_schema("a char(4), b varchar(9)")


def test_merge_schemas_adds_fields_and_rejects_type_changes(spark):
    existing_schema = parse_schema("a int, r struct<x: int>")
    merged_schema = merge_schemas(
        existing_schema, parse_schema("r struct<y: int>, b int")
    )
    assert merged_schema == parse_schema("a int, r struct<x: int, y: int>, b int")
    with pytest.raises(SchemaError, match="x is stored as int"):
        merge_schemas(existing_schema, parse_schema("r struct<x: string>"))

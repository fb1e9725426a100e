"""Conform DataFrames to a declared schema and detect values that violate it."""

import warnings
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    count_if,
    format_string,
    length,
    lit,
    nullif,
    octet_length,
    raise_error,
    rtrim,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    StructField,
    StructType,
    TimestampType,
)

from smeltery.errors import LoadWarning, SchemaError
from smeltery.functions.names import column, quote
from smeltery.functions.schemas import (
    declared_lengths,
    declared_type,
    match_fields,
    parse_schema,
)
from smeltery.functions.times import utc_day
from smeltery.operators.reports import aggregate_to_rows


def conform(df: DataFrame, target_schema: str | StructType) -> DataFrame:
    """Return exactly the target schema's columns, with its column order, casing and types.

    Names match case-insensitively, including in nested structs. Extra columns are dropped, and
    missing ones are filled with null, with a warning. Timestamps are cast to dates in UTC.

    Raises `SchemaError` if a required column is missing or a cast is unsafe, such as string to
    numeric. An overflow, or a null in a required column, fails the job at execution time.
    """
    schema = parse_schema(target_schema)
    missing = _missing_fields(df, schema)
    for path, target, source in match_fields(schema, df.schema):
        if source and (pre_cast := _get_pre_cast_transform(target, source)):
            df = _replace(df, path, pre_cast(column(*path)).cast(target.dataType))
        if source and source.nullable and not target.nullable:
            df = _replace(df, path, _assert_not_null(path))
    try:
        conformed_df = df.to(_as_nullable(schema))
    except AnalysisException as error:
        raise SchemaError(error.getMessage()) from error
    if missing:
        warnings.warn(
            f"filled with null: {', '.join(missing)}", LoadWarning, stacklevel=2
        )
    return conformed_df


def conform_leniently(df: DataFrame, target_schema: str | StructType) -> DataFrame:
    """Cast to the target schema, using null for failed casts, and add a `faults` column.

    `faults` lists the columns that failed to cast or are required but null; null if none.
    """
    cast_columns, faults = _try_conversions(df, parse_schema(target_schema))
    return df.select(*cast_columns, faults.alias("faults"))


def split_rejects(
    df: DataFrame, target_schema: str | StructType
) -> tuple[DataFrame, DataFrame]:
    """Return valid rows cast to the schema, and rejected rows with original values and `faults`."""
    cast_columns, faults = _try_conversions(df, parse_schema(target_schema))
    valid_df = df.filter(faults.isNull()).select(*cast_columns)
    rejected_df = df.filter(faults.isNotNull()).select("*", faults.alias("faults"))
    return valid_df, rejected_df


def overlong_conditions(schema: StructType) -> dict[str, Column]:
    """Map each char and varchar column to a predicate for values over its declared length."""
    return {
        # Check the byte length first: it needs no decoding and rules out nearly every value.
        name: (octet_length(column(name)) > limit) & (_trimmed_length(name) > limit)
        for name, limit in declared_lengths(schema).items()
    }


def length_violations(df: DataFrame, target_schema: str | StructType) -> DataFrame:
    """Report the checked count, violation count and maximum length per char or varchar column."""
    schema = parse_schema(target_schema)
    conditions = overlong_conditions(schema)
    if not conditions:
        raise SchemaError("the schema declares no char or varchar column")
    return aggregate_to_rows(
        df,
        [
            {
                "column_name": lit(name),
                "declared_type": lit(declared_type(schema[name])),
                "checked_rows": count(column(name)),
                "too_long_rows": count_if(is_too_long),
                "max_length": F.max(_trimmed_length(name)),
            }
            for name, is_too_long in conditions.items()
        ],
    )


def _trimmed_length(name: str) -> Column:
    """Count code points, excluding trailing spaces, which SQL length checks ignore."""
    return length(rtrim(column(name)))


def _missing_fields(df: DataFrame, schema: StructType) -> list[str]:
    """Return the schema fields missing from `df`; raise `SchemaError` if any is required."""
    missing = {
        ".".join(path): target
        for path, target, source in match_fields(schema, df.schema)
        if not source
    }
    if required := [name for name, field in missing.items() if not field.nullable]:
        raise SchemaError(f"required but missing: {', '.join(required)}")
    return list(missing)


def _try_conversions(df: DataFrame, schema: StructType) -> tuple[list[Column], Column]:
    _missing_fields(df, schema)
    cast_columns, faults = [], []
    for path, target, source in match_fields(schema, df.schema):
        if len(path) > 1:
            continue
        raw_value = column(source.name) if source else lit(None)
        pre_cast = source and _get_pre_cast_transform(target, source)
        value = (pre_cast(raw_value) if pre_cast else raw_value).try_cast(
            target.dataType
        )
        is_invalid = (
            value.isNull() & raw_value.isNotNull()
            if target.nullable
            else value.isNull()
        )
        cast_columns.append(value.alias(target.name, metadata=target.metadata))
        faults.append(when(is_invalid, target.name))
    return cast_columns, nullif(concat_ws(",", *faults), lit(""))


def _get_pre_cast_transform(
    target: StructField, source: StructField
) -> Callable[[Column], Column] | None:
    """Return the transform, if any, that makes a cast independent of time zone and Java version."""
    match source.dataType, target.dataType:
        case TimestampType(), DateType():
            return utc_day
        case DoubleType(), DecimalType():
            return _format_double
    return None


def _format_double(number: Column) -> Column:
    """Format a finite double, avoiding the extra digits Java 17 prints for some large values."""
    candidates = [
        format_string(f"%.{precision}e", number) for precision in (14, 15, 16)
    ]
    lossless = [when(text.cast("double") == number, text) for text in candidates]
    is_small = F.abs(number) < 1e15
    is_finite = F.abs(number) < float("inf")
    return when(is_small, number.cast("string")).when(is_finite, coalesce(*lossless))


def _as_nullable(schema: StructType) -> StructType:
    """Make all fields nullable, as in file sources; required fields are checked by value."""
    return StructType(
        [
            StructField(
                field.name,
                (
                    _as_nullable(dtype)
                    if isinstance(dtype := field.dataType, StructType)
                    else dtype
                ),
                metadata=field.metadata,
            )
            for field in schema
        ]
    )


def _assert_not_null(path: tuple[str, ...]) -> Column:
    is_null = column(*path).isNull()
    if len(path) > 1:
        is_null &= column(*path[:-1]).isNotNull()
    return when(is_null, raise_error(f"{'.'.join(path)} is required")).otherwise(
        column(*path)
    )


def _replace(df: DataFrame, path: tuple[str, ...], value: Column) -> DataFrame:
    root, *nested_path = path
    if nested_path:
        value = column(root).withField(".".join(map(quote, nested_path)), value)
    return df.withColumn(root, value)

"""Parse, compare and merge declared schemas."""

import json
from collections.abc import Iterator

from pyspark.errors import PySparkException
from pyspark.sql.types import CharType, StringType, StructField, StructType, VarcharType

from smeltery.errors import SchemaError

# Field metadata key under which Spark stores a string column's char(n) or varchar(n) type.
_LENGTH_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"
# Field metadata key for the default (a SQL literal) that Spark uses when a file lacks the column.
EXISTS_DEFAULT_KEY = "EXISTS_DEFAULT"


def parse_schema(schema: str | StructType) -> StructType:
    """Parse a schema from a DDL or JSON string.

    char(n) and varchar(n) columns become strings with the original type stored in their metadata.
    DataFrames accept this representation, and tables restore the declared type from it.
    """
    if isinstance(schema, str):
        try:
            is_json = schema.lstrip().startswith("{")
            schema = (
                StructType.fromJson(json.loads(schema))
                if is_json
                else StructType.fromDDL(schema)
            )
        except (PySparkException, ValueError, KeyError, TypeError) as error:
            raise SchemaError(f"not a valid schema: {error}") from error
    if not isinstance(schema, StructType):
        raise SchemaError(f"a schema is a list of named columns, not {schema!r}")
    return StructType([_move_length_to_metadata(field) for field in schema])


def _move_length_to_metadata(field: StructField) -> StructField:
    if not isinstance(field.dataType, CharType | VarcharType):
        return field
    metadata = {**field.metadata, _LENGTH_TYPE_KEY: field.dataType.simpleString()}
    return StructField(field.name, StringType(), field.nullable, metadata)


def strip_metadata(schema: StructType) -> StructType:
    """Return a schema with only column names, types and defaults for missing columns."""
    stripped_schema = StructType()
    for field in schema:
        default_metadata = {
            key: value
            for key, value in field.metadata.items()
            if key == EXISTS_DEFAULT_KEY
        }
        stripped_schema.add(field.name, field.dataType, metadata=default_metadata)
    return stripped_schema


def declared_type(field: StructField) -> str:
    """Return the field's declared SQL type, such as `decimal(7,2)` or `char(16)`."""
    return field.metadata.get(_LENGTH_TYPE_KEY, field.dataType.simpleString())


def declared_lengths(schema: StructType) -> dict[str, int]:
    """Map each char(n) and varchar(n) column to its declared length."""
    return {
        field.name: int(declared_type(field).partition("(")[2].rstrip(")"))
        for field in schema
        if isinstance(field.dataType, StringType) and _LENGTH_TYPE_KEY in field.metadata
    }


def match_fields(
    declared: StructType, actual: StructType, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], StructField, StructField | None]]:
    """Recursively match fields by name, yielding (path, declared field, actual field or None)."""
    actual_by_name = {field.name.lower(): field for field in actual}
    for declared_field in declared:
        actual_field = actual_by_name.get(declared_field.name.lower())
        yield (*path, declared_field.name), declared_field, actual_field
        if actual_field and _all_structs(declared_field, actual_field):
            yield from match_fields(
                declared_field.dataType,
                actual_field.dataType,
                (*path, declared_field.name),
            )


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Return `existing` plus new `incoming` fields, including nested ones. Reject type changes."""
    incoming_by_name = {field.name.lower(): field for field in incoming}
    fields = []
    for old in existing:
        new = incoming_by_name.pop(old.name.lower(), old)
        if _all_structs(old, new):
            old = StructField(
                old.name, merge_schemas(old.dataType, new.dataType), True, old.metadata
            )
        elif old.dataType.simpleString() != new.dataType.simpleString():
            raise SchemaError(
                f"{old.name} is stored as {declared_type(old)} and cannot become "
                f"{declared_type(new)}"
            )
        fields.append(old)
    return StructType([*fields, *incoming_by_name.values()])


def _all_structs(*fields: StructField) -> bool:
    return all(isinstance(field.dataType, StructType) for field in fields)

"""Strict, type-aware JSON parsing with built-in expressions.

`from_json` ignores content after the first value. When parsing values as strings, it reformats
numbers and cannot distinguish `5` from `"5"`. These expressions handle those cases in the JVM.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

# Reader options that accept only standard JSON, with no limit on number length or nesting depth.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}

_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?[0-9][0-9.eE+-]*+"
_TAG = ":"

_VALID_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_VALID_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:(\.)[0-9]++)?+(?![0-9.eE+-])"
_SKIP_TO_VALUE = rf'(?:[^"0-9-]++|"{_STRING_CONTENT}"(?=\s*+:))*+'


def is_single_json_object(text: Column) -> Column:
    """Check that the text is exactly one complete JSON object, ignoring surrounding whitespace.

    The text is parsed as the first element of an array. The second element, a checksum sentinel,
    parses correctly only if the first one ends exactly where the text ends.
    """
    checksum = xxhash64(text).cast("string")
    array_json = concat(lit("["), text, lit(',{"end":"'), checksum, lit('"}]'))
    elements = from_json(array_json, "array<struct<end:string>>", STRICT_JSON)
    return get(elements, 1)["end"].eqNullSafe(checksum) & text.rlike(r"\A\s*\{")


def mask_json_values(text: Column) -> Column:
    """Replace string and number values with the placeholders `"11"`, `11` or `1.1`.

    Keys, types and validity are preserved, so payloads with the same layout give the same result.
    The text is left unchanged from the first token that is not recognized as valid.
    """
    next_value_pattern = (
        rf'\G({_SKIP_TO_VALUE})(?:("){_VALID_CONTENT}"|{_VALID_NUMBER})'
    )
    return regexp_replace(text, next_value_pattern, r"$1$2\1$3\1$2")


def unquote_numbers(text: Column, field_names: Sequence[str]) -> Column:
    """Unquote numeric strings (`"5"` to `5`) in every occurrence of the named fields."""
    key_pattern = "|".join(map(re.escape, field_names))
    return regexp_replace(
        text, rf'("(?:{key_pattern})"\s*+:\s*+)"({_VALID_NUMBER})"', "$1$2"
    )


def _tag_scalars(text: Column) -> Column:
    """Tag scalars in valid JSON to preserve their types when parsed as strings.

    The string `"abc"`, as a key or a value, becomes `":abc"`. The number `1.50` becomes `"1.50:"`.
    """
    return regexp_replace(text, f'"({_STRING_CONTENT})"|({_NUMBER})', f'"$2{_TAG}$1"')


def parse_tagged_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields of a valid JSON object into a struct of tagged values.

    For duplicate keys, the last value is used.
    """
    tagged_schema = StructType(
        [StructField(_TAG + name, StringType()) for name in field_names]
    )
    output_schema = StructType(
        [StructField(name, StringType()) for name in field_names]
    )
    return from_json(_tag_scalars(text), tagged_schema, STRICT_JSON).cast(output_schema)


def parse_tagged_members(text: Column) -> Column:
    """Parse a valid JSON object into structs of tagged `key` and `value`, in source order."""
    return map_entries(from_json(_tag_scalars(text), "map<string,string>", STRICT_JSON))


def deduplicate_members(members: Column) -> Column:
    """Keep the last member per `key`. Pass a column reference, as it is evaluated repeatedly."""
    keys, count = members["key"], size(members)
    deduplicated = F.filter(
        members,
        lambda member, i: ~array_contains(F.slice(keys, i + 2, count), member["key"]),
    )
    return when(size(array_distinct(keys)) == count, members).otherwise(deduplicated)


def string_value(tagged: Column) -> Column:
    """Strip the tag from a tagged key or string."""
    return substr(tagged, lit(2))


def number_literal(tagged: Column) -> Column:
    """Return the original literal of a tagged number, or null for any other value."""
    is_number = tagged.endswith(_TAG) & ~tagged.startswith(_TAG)
    return when(is_number, substring_index(tagged, _TAG, 1))


def json_type(tagged: Column) -> Column:
    """Return a tagged value's type: null, string, object, array, boolean, decimal or integer."""
    return (
        when(tagged.isNull(), "null")
        .when(tagged.startswith(_TAG), "string")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .when(~tagged.endswith(_TAG), "boolean")
        .when(
            tagged.contains(".") | tagged.contains("e") | tagged.contains("E"),
            "decimal",
        )
        .otherwise("integer")
    )


def may_be_reserialized(text: Column) -> Column:
    """Check whether a `from_json` string field may be a reserialized number, array or object."""
    return text.rlike(r'\A(?:[\[{"]|-?[0-9]++(?:\.[0-9]++)?+(?:E-?[0-9]++)?+\z)')


def text_value(tagged: Column) -> Column:
    """Return the text of a tagged string, or the JSON text of any other non-null value."""
    is_string = tagged.startswith(_TAG)
    return when(is_string, string_value(tagged)).when(~is_string, compact_json(tagged))


def to_json_string(text: Column) -> Column:
    """Encode text as a JSON string, escaping only where JSON requires it."""
    return btrim(to_json(array(text)), lit("[]"))


def compact_json(tagged: Column) -> Column:
    """Serialize a tagged value as minified JSON, preserving member order and number literals."""

    def untag(token: Column) -> Column:
        content = from_json(concat(lit("["), token, lit("]")), "array<string>")[0]
        return (
            when(token.startswith('"' + _TAG), to_json_string(string_value(content)))
            .when(token.startswith('"'), btrim(token, lit('"' + _TAG)))
            .otherwise(token)
        )

    tokens = regexp_extract_all(tagged, lit(f'"{_STRING_CONTENT}"|[^"]+'), 0)
    return (
        when(tagged.isNull(), "null")
        .when(tagged.startswith(_TAG), to_json_string(string_value(tagged)))
        .when(tagged.endswith(_TAG), number_literal(tagged))
        .otherwise(array_join(transform(tokens, untag), ""))
    )

"""Parse JSON message bodies, add audit columns, rescue unparsed values and detect schema drift."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    current_timestamp,
    explode,
    expr,
    from_json,
    inline,
    is_valid_utf8,
    json_object_keys,
    lit,
    octet_length,
    rtrim,
    size,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import LongType, NumericType, StringType, StructField, StructType

from smeltery.errors import SchemaError
from smeltery.functions import json_text
from smeltery.functions.schemas import parse_schema
from smeltery.functions.text import decode_utf8
from smeltery.functions.times import event_time, utc_day
from smeltery.operators.reports import record

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


@dataclass(frozen=True)
class Payload:
    """Schema and parser for a topic's JSON bodies. All methods support streaming and batch.

    `clock` names the optional event-time field, set by the producer in epoch milliseconds.
    Invalid UTF-8 makes a body `broken`, unless `replace_invalid_bytes` is set to substitute U+FFFD.
    """

    declared: str | StructType
    clock: str | None = None
    replace_invalid_bytes: bool = False

    @cached_property
    def schema(self) -> StructType:
        return parse_schema(self.declared)

    def check(self) -> None:
        """Raise `SchemaError` unless the schema is valid and `clock`, if set, is a bigint field."""
        bigint_fields = [
            field.name for field in self.schema if isinstance(field.dataType, LongType)
        ]
        if self.clock and self.clock not in bigint_fields:
            raise SchemaError(
                f"the clock {self.clock!r} is not a declared bigint field"
            )

    def only(self, *names: str) -> Payload:
        """Return a copy pruned to the named fields, which is cheaper to parse."""
        pruned = StructType([self.schema[name] for name in names])
        return replace(
            self, declared=pruned, clock=self.clock if self.clock in names else None
        )

    def parse(self, messages_df: DataFrame) -> DataFrame:
        """Add `parsed_records` and `body_kind` to every message, including malformed ones.

        `body_kind` is `blank` (the record is null), `broken` if the body is not one complete JSON
        object (all fields are null), `mistyped` if a field has the wrong type (that field is null),
        or `sound`. Field names match top-level keys exactly; duplicate keys use the last value.

        Flat, well-typed bodies are parsed once. Only the others are reparsed to classify them.
        """
        helper_cols, result = self._parsing
        for name, value in helper_cols.items():
            messages_df = messages_df.withColumn(name, value)
        # Predicate pushdown copies a projection into each downstream filter, but never a generator.
        return messages_df.select("*", inline(array(result))).drop(*helper_cols)

    def fields(self, messages_df: DataFrame, *names: str) -> DataFrame:
        """Parse only the named fields and add them as top-level columns."""
        return (
            self.only(*names)
            .parse(messages_df)
            .select(*messages_df.columns, "parsed_records.*")
        )

    def with_audit_columns(self, parsed_df: DataFrame) -> DataFrame:
        """Add event, enqueue and processing timestamps, the enqueue date and a record UUID."""
        event_time_cols = {}
        if self.clock:
            event_time_cols["iot_event_timestamp"] = event_time(
                col("parsed_records")[self.clock]
            )
        return parsed_df.withColumns(
            {
                **event_time_cols,
                "eh_enqueued_timestamp": col("msg_timestamp"),
                "eh_enqueued_date": utc_day(col("msg_timestamp")),
                "etl_processed_timestamp": current_timestamp(),
                "etl_rec_uuid": expr("uuid()"),
            }
        )

    def to_bronze(self, messages_df: DataFrame) -> DataFrame:
        """Build bronze rows: parse messages, add audit columns and drop the raw key and body."""
        return drop_raw_bytes(self.with_audit_columns(self.parse(messages_df)))

    def to_bronze_with_rescue(self, messages_df: DataFrame) -> DataFrame:
        """Build the same rows as `to_bronze`, plus a `_rescued_data` column.

        It holds a JSON object of the undeclared or mistyped members, or null if there are none.
        """
        text = self._body_text()
        kind = col("body_kind")
        names = self.schema.names
        non_null_fields = array(
            *[when(col("parsed_records")[n].isNotNull(), n) for n in names]
        )
        # Every member has a colon, so counting colons rules out most bodies without reparsing.
        colon_count = octet_length(text) - octet_length(F.replace(text, lit(":")))
        undeclared = array_except(json_object_keys(text), lit(names))
        has_undeclared = (colon_count > size(array_compact(non_null_fields))) & (
            size(undeclared) > 0
        )
        needs_rescue = (kind == "mistyped") | ((kind == "sound") & has_undeclared)

        def should_rescue(member: Column) -> Column:
            name = json_text.string_value(member["key"])
            is_unparsed = member["value"].isNotNull() & (
                array_position(non_null_fields, name) == 0
            )
            return ~name.isin(names) | is_unparsed

        def serialize(member: Column) -> Column:
            return concat_ws(
                ":", *[json_text.compact_json(member[p]) for p in ("key", "value")]
            )

        rescued_members = F.filter(
            json_text.deduplicate_members(col("_members")), should_rescue
        )
        rescued_json = concat(
            lit("{"), array_join(transform(rescued_members, serialize), ","), lit("}")
        )
        return drop_raw_bytes(
            self.with_audit_columns(self.parse(messages_df))
            .withColumn(
                "_members", when(needs_rescue, json_text.parse_tagged_members(text))
            )
            .withColumn("_rescued_data", rescued_json)
            .drop("_members")
        )

    def rescued_values(self, df: DataFrame) -> DataFrame:
        """Explode `_rescued_data` into rows with `field_name`, `reason` and `json_value`."""
        name = json_text.string_value(col("_member.key"))
        reason = when(name.isin(self.schema.names), "wrong_type").otherwise(
            "undeclared"
        )
        value = json_text.compact_json(col("_member.value"))
        return (
            df.filter(col("_rescued_data").isNotNull())
            .withColumn(
                "_member", explode(json_text.parse_tagged_members(col("_rescued_data")))
            )
            .withColumns({"field_name": name, "reason": reason, "json_value": value})
            .drop("_rescued_data", "_member")
        )

    def unquote_numbers(self, messages_df: DataFrame) -> DataFrame:
        """Repair bodies in which the producer quoted the value of a numeric field."""
        numeric_fields = [
            field.name
            for field in self.schema
            if isinstance(field.dataType, NumericType)
        ]
        text = self._body_text()
        repaired = when(
            is_valid_utf8(text), json_text.unquote_numbers(text, numeric_fields)
        )
        return messages_df.withColumn(
            "msg_value", repaired.otherwise(text).cast("binary")
        )

    def census(self, messages_df: DataFrame) -> DataFrame:
        """Report message counts and first and last seen times per top-level field and JSON type.

        Messages are first grouped by their body with values masked, so each shape is parsed once.
        """
        text = self._body_text()
        masked_body = col("outline")
        aggregates = [
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        ]
        members = when(
            json_text.is_single_json_object(masked_body),
            json_text.parse_tagged_members(masked_body),
        )
        name = json_text.string_value(col("key"))
        return (
            messages_df.filter(is_valid_utf8(text))
            .select(
                json_text.mask_json_values(text).alias("outline"),
                lit(1).alias("messages"),
                col("msg_timestamp").alias("first_seen"),
                col("msg_timestamp").alias("last_seen"),
            )
            .groupBy(masked_body)
            .agg(*aggregates)
            .withColumn("members", members)
            .select("*", inline(json_text.deduplicate_members(col("members"))))
            .groupBy(
                name.alias("field_name"),
                json_text.json_type(col("value")).alias("json_type"),
                name.isin(self.schema.names).alias("is_declared"),
            )
            .agg(*aggregates)
        )

    def _body_text(self) -> Column:
        body = col("msg_value")
        return decode_utf8(body) if self.replace_invalid_bytes else body.cast("string")

    @property
    def _text_fields(self) -> list[str]:
        return [
            field.name
            for field in self.schema
            if isinstance(field.dataType, StringType)
        ]

    @cached_property
    def _parsing(self) -> tuple[dict[str, Column], Column]:
        """Helper columns in dependency order, and the parse result derived from them."""
        text = col("_text")
        first_pass = col("_first")
        is_complete = col("_complete")
        permissive_schema = StructType(
            [*self.schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
        )
        options = {
            **json_text.STRICT_JSON,
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        }
        is_parsed = first_pass[_CORRUPT_RECORD_COLUMN].isNull()
        # Parse failures are expensive, so skip text that cannot be a JSON object.
        is_candidate = text.endswith("}") & is_valid_utf8(text)
        is_flat = is_parsed & _ends_at_first_brace(text)
        second_pass = json_text.parse_tagged_fields(text, self.schema.names)
        maybe_reserialized = [
            json_text.may_be_reserialized(first_pass[name])
            for name in self._text_fields
        ]
        tagged = col("_tagged")
        text_values = array(*[tagged[name] for name in self._text_fields]).cast(
            "array<string>"
        )
        helper_cols = {
            "_text": _trim_trailing_whitespace(self._body_text()),
            "_first": when(is_candidate, from_json(text, permissive_schema, options)),
            "_complete": first_pass.isNotNull()
            & (is_flat | json_text.is_single_json_object(text)),
            "_tagged": when(
                is_complete & reduce(or_, maybe_reserialized, ~is_parsed), second_pass
            ),
            "_texts": when(
                tagged.isNotNull(), transform(text_values, json_text.text_value)
            ),
        }
        reparsed, is_mistyped = self._recheck(first_pass, tagged, col("_texts"))
        null_fields = record(
            {field.name: lit(None).cast(field.dataType) for field in self.schema}
        )

        def build_result(parsed: Column, kind: str | Column) -> Column:
            return record({"parsed_records": parsed, "body_kind": lit(kind)})

        return helper_cols, (
            when(text.isNull() | (text == ""), build_result(lit(None), "blank"))
            .when(~is_complete, build_result(null_fields, "broken"))
            .when(
                tagged.isNull(),
                build_result(first_pass.dropFields(_CORRUPT_RECORD_COLUMN), "sound"),
            )
            .otherwise(
                build_result(reparsed, when(is_mistyped, "mistyped").otherwise("sound"))
            )
        )

    def _recheck(
        self, first_pass: Column, tagged: Column, text_values: Column
    ) -> tuple[Column, Column]:
        """Return the record and a type mismatch flag for a complete body that needed reparsing."""
        values = {
            field.name: (
                json_text.number_literal(tagged[field.name]).try_cast(field.dataType)
                if isinstance(field.dataType, NumericType)
                else first_pass[field.name]
            )
            for field in self.schema
        }
        values |= {name: text_values[i] for i, name in enumerate(self._text_fields)}
        type_mismatches = [
            tagged[field.name].isNotNull() & values[field.name].isNull()
            for field in self.schema
            if not isinstance(field.dataType, StringType)
        ]
        return record(values), reduce(or_, type_mismatches, lit(False))


def drop_raw_bytes(messages_df: DataFrame) -> DataFrame:
    return messages_df.drop("msg_key", "msg_value")


def _trim_trailing_whitespace(text: Column) -> Column:
    return when(text.endswith("}"), text).otherwise(rtrim(text, lit(" \t\r\n")))


def _ends_at_first_brace(text: Column) -> Column:
    """Check whether the first `}` is the last character, which rules out trailing content."""
    return octet_length(substring_index(text, "}", 1)) + 1 == octet_length(text)

"""Parse cell text into typed values. Cells that are invalid for the target type become null."""

import re
from collections.abc import Callable
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
)

_INTEGER = r"[+-]?[0-9]+"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}
_PATTERNS = {
    **dict.fromkeys(_INTEGER_BITS, _INTEGER),
    **dict.fromkeys([FloatType, DoubleType, DecimalType], _NUMBER),
    BooleanType: "TRUE|FALSE",
    DateType: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse_cell(text: Column, data_type: DataType) -> Column:
    """Cast cell text to the given type, returning null if it is invalid."""
    if isinstance(data_type, StringType):
        return text
    return when(
        text.rlike(rf"\A(?:{_get_type_pattern(data_type)})\z"), text.try_cast(data_type)
    )


def make_cell_parser(data_type: DataType) -> Callable[[str | None], object]:
    """Build a Python equivalent of `parse_cell` for the data source, which must emit typed rows."""
    if isinstance(data_type, StringType):
        return lambda text: text
    matches_pattern = re.compile(_get_type_pattern(data_type)).fullmatch

    def parse(text: str | None) -> object:
        try:
            return (
                _convert_cell(text, data_type)
                if text and matches_pattern(text)
                else None
            )
        except (ValueError, ArithmeticError):
            return None

    return parse


def _get_type_pattern(data_type: DataType) -> str:
    if type(data_type) not in _PATTERNS:
        raise ValueError(f"cells cannot be read as {data_type.simpleString()}")
    return _PATTERNS[type(data_type)]


def _convert_cell(text: str, data_type: DataType) -> object:
    match data_type:
        case IntegralType():
            number = int(text)
            limit = 2 ** (_INTEGER_BITS[type(data_type)] - 1)
            return number if -limit <= number < limit else None
        case DecimalType(precision=precision, scale=scale):
            return Decimal(text).quantize(
                Decimal(10) ** -scale, ROUND_HALF_UP, Context(precision)
            )
        case BooleanType():
            return text == "TRUE"
        case DateType():
            return date.fromisoformat(text)
        case _:
            return float(text)

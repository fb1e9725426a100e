"""Decode and search file contents as text."""

from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8


def decode_utf8(content: Column) -> Column:
    """Decode the full content as UTF-8, replacing invalid byte sequences with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Check whether the text contains a literal substring, ignoring case for ASCII letters only."""
    return text.rlike("(?i)" + "".join(rf"\x{{{ord(char):x}}}" for char in substring))

"""Column expressions for tokenising text and parsing lines into typed fields."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    lit,
    regexp_extract,
    right,
    rtrim,
    size,
    split,
    timestamp_seconds,
    translate,
    when,
)

# Characters that separate words within a line.
WORD_DELIMITERS = " \t,:.!"

# Number syntax accepted in input files. Possessive quantifiers keep matching linear.
_INTEGER = r"[+-]?[0-9]{1,18}"
_DECIMAL = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))


def words(text: Column, delimiters: str = WORD_DELIMITERS) -> Column:
    """Split text on delimiters and line breaks, returning the non-empty tokens in order."""
    return array_remove(split(text, _build_char_class(delimiters + "\r\n") + "+"), "")


def lines(text: Column) -> Column:
    """Split text on CRLF, LF or CR. A trailing line terminator does not add an empty line."""
    parts = split(text, r"\r\n?|\n")
    has_trailing_empty = right(text, lit(1)).isin("", "\r", "\n")
    return when(has_trailing_empty, F.slice(parts, 1, size(parts) - 1)).otherwise(parts)


def fields(line: Column, separators: str) -> Column:
    """Split a line on each separator character, dropping only trailing empty fields.

    An empty line yields one empty field; a line containing only separators yields no fields.
    """
    trimmed = rtrim(line, lit(separators))
    no_fields = when((trimmed == "") & (line != ""), array().cast("array<string>"))
    return no_fields.otherwise(split(trimmed, _build_char_class(separators)))


def _build_char_class(characters: str) -> str:
    # The JVM has a fast path for single-character splits that avoids compiling a regex per row.
    escaped = re.escape(characters)
    return escaped if len(characters) == 1 else f"[{escaped}]"


def strip_name(name: Column) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return btrim(name, lit(_CONTROLS_AND_SPACE))


def parse_integer(field: Column) -> Column:
    """Parse an integer of up to 18 digits with no surrounding whitespace; return null if invalid."""
    return when(field.rlike(rf"\A{_INTEGER}\z"), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """Parse a decimal with optional exponent and surrounding spaces as a double.

    Invalid input returns null, and overflow returns infinity.
    """
    return when(field.rlike(rf"\A{_DECIMAL}\z"), field.try_cast("double"))


def parse_decimal_array(comma_free_fields: Column) -> Column:
    """Parse each element like :func:`parse_decimal`; return null unless all are valid decimals."""
    all_decimal = array_join(comma_free_fields, ",").rlike(
        rf"\A{_DECIMAL}(?:,{_DECIMAL})*+\z"
    )
    return when(all_decimal, comma_free_fields.try_cast("array<double>"))


def parse_epoch_seconds(field: Column) -> Column:
    """Parse Unix epoch seconds (up to ten digits) as a timestamp; return null if invalid."""
    seconds = when(field.rlike(r"\A[0-9]{1,10}\z"), field.try_cast("bigint"))
    return timestamp_seconds(seconds)


def extract_host(url: Column) -> Column:
    """Extract the text between a URL's first ``://`` and the next slash, or an empty string."""
    return regexp_extract(url, "://([^/]*)", 1)


def normalize_host(host: Column) -> Column:
    """Lowercase the ASCII letters in a host; return null if it is empty."""
    return when(
        host != "", translate(host, string.ascii_uppercase, string.ascii_lowercase)
    )

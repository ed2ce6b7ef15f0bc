"""Strict parsing of individual CSV lines.

Spark's `from_csv` and casts are permissive: they accept stray quotes, padded numbers and `yes` for true. Billing
data must not be silently coerced, so these expressions accept only RFC 4180 and exactly one format per type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Possessive quantifiers prevent recursion in Java's regex engine, regardless of field length.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_FIELD_AND_COMMA = rf"\G({_FIELD}),"

INTEGER = r"-?[0-9]++"
DECIMAL = rf"{INTEGER}(?:\.[0-9]++)?"
BOOLEAN = r"(?i:true|false)"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = rf"{DATE} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_PATTERNS_BY_TYPE = {
    IntegerType: INTEGER,
    LongType: INTEGER,
    DecimalType: DECIMAL,
    BooleanType: BOOLEAN,
    DateType: DATE,
    TimestampNTZType: TIMESTAMP,
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if the quoting is invalid."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE), transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches `pattern`, one of the regexes defined above."""
    return text.rlike(rf"\A{pattern}\z")


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`, returning null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return when(field != "", field)
    return when(
        matches_pattern(field, _PATTERNS_BY_TYPE[type(data_type)]),
        field.try_cast(data_type),
    )

"""Strict parsing of CSV lines and field values.

Spark's CSV reader and casts are permissive: they close unterminated quotes, trim whitespace and
accept values such as ``6.0`` or ``2024-1-5``. Uploads are validated against an exact grammar, so a
malformed line is quarantined rather than loaded with coerced values. The parsers return null for
invalid input and never fail the job.
"""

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
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from freightstar.functions import as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on input of any length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"-?[0-9]++"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into unquoted fields, or return null if the line is malformed.

    A field must either contain no quotes or commas, or be fully quoted with inner quotes doubled.
    An empty string represents a missing value.
    """
    line = as_column(line)
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def parse_value(text: Column, data_type: DataType, allow_time: bool = False) -> Column:
    """Parse ``text`` as ``data_type``. ``allow_time`` accepts and discards a date's time part."""
    if isinstance(data_type, StringType):
        return when(text != "", text)
    if isinstance(data_type, IntegralType):
        return when(_matches(text, _INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        pattern = rf"{_INTEGER_PATTERN}(?:\.[0-9]{{1,{data_type.scale}}})?"
        return when(_matches(text, pattern), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        pattern = (
            rf"{_DATE_PATTERN}(?: {_TIME_PATTERN})?" if allow_time else _DATE_PATTERN
        )
        return when(_matches(text, pattern), text.try_cast(data_type))
    raise ValueError(f"no strict text form is defined for {data_type.simpleString()}")


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a plain decimal number of any precision."""
    return _matches(text, rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?")


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )

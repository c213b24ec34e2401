"""Strict CSV field parsing. Malformed input yields null and never raises.

Spark's built-in CSV reader and casts are permissive: they accept stray quotes, padding and partial
dates. Payment files need strict parsing so that corrupt records are detected and quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampType,
)

from swipewatch.functions.clock import MICROS_PER_MINUTE

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r',("(?:[^"]++|"")*+"|[^",]*+)'
_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_LOCAL_TIME = (
    rf"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_CLOCK}:[0-5][0-9](?:\.[0-9]{{1,6}})?"
)
_TIME = rf"\A({_LOCAL_TIME})(?:Z|[+-]{_CLOCK})?\z"
_CODE = r"\A[0-9]{1,9}\z"
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split an RFC 4180 line into fields, preserving quotes. Validate the result with :func:`is_well_quoted`."""
    matched_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return when(line.contains('"'), matched_fields).otherwise(split(line, ","))


def is_well_quoted(line: Column, fields: Column) -> Column:
    """Return true if joining the fields reproduces the line; malformed quoting leaves unmatched text."""
    return array_join(fields, ",") == line


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss`` with up to six fractional digits and an optional ``Z`` or offset (default UTC)."""
    local_as_utc = concat(regexp_extract(text, _TIME, 1), lit("Z")).try_cast(
        "timestamp"
    )
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("long") * 60 + substring(
        text, -2, 2
    ).try_cast("long")
    offset_minutes = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return timestamp_micros(
        unix_micros(local_as_utc) - offset_minutes * MICROS_PER_MINUTE
    )


def parse_code(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer."""
    return when(text.rlike(_CODE), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as a finite double."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``. Strings are returned unchanged."""
    if data_type == StringType():
        return text
    parsers = {
        TimestampType(): parse_time,
        IntegerType(): parse_code,
        DoubleType(): parse_decimal,
    }
    return parsers[data_type](text)

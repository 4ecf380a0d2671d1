"""Expressions for parsing CSV text stored in a column.

``from_csv`` needs one schema for all rows and silently repairs malformed quoting. Each uploaded
file has its own header and its errors must be reported, so files are parsed with regexes instead.
Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FIRST_LINE = rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_VALID_FIELD = rf'(?>{_QUOTED}|[^",]*+)'
_VALID_LINE = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"
_INTEGER = r"\A *+[+-]?[0-9]++(?:\.0)? *+\z"


def first_line(text: Column) -> Column:
    """Return the first non-empty line of a file, without the byte order mark or line ending."""
    return regexp_extract(text, _FIRST_LINE, 1)


def non_empty_lines(text: Column) -> Column:
    """Return all non-empty lines of a file, in order."""
    body = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return array_remove(split(replace(body, lit("\r\n"), lit("\n")), "\n"), "")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Most lines have no quotes and only need a comma split."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def is_well_quoted(line: Column) -> Column:
    """Check that a line has no unclosed or stray quotes."""
    return ~line.contains('"') | line.rlike(_VALID_LINE)


def parse_integer(text: Column) -> Column:
    """Parse a bigint, allowing a sign, a ``.0`` suffix and space padding; null if invalid."""
    return when(text.rlike(_INTEGER), substring_index(text, ".", 1).try_cast("long"))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)

"""Extract strictly typed values from JSON using Spark's variant type.

``from_json`` coerces numbers to strings and cannot distinguish a missing field from a type
mismatch. A variant preserves each value's JSON type, so validation can tell them apart.

Variant parsing does round numbers with an exponent or very many digits. To avoid precision loss,
these rare numbers are converted to strings before parsing, prefixed with a ``tag`` that no other
string starts with, and then parsed from their digits.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    schema_of_variant,
    split,
    substring_index,
    when,
    zeroifnull,
)

_SIGNED_DIGITS = r"\A[+-]?[0-9]++\z"
_MAY_BE_ROUNDED = r"[0-9](?:[eE]|[0-9.]{29})"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_EXACT_NUMBER = r"[-0-9][0-9.]{0,29}+(?![0-9.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_UP_TO_ROUNDED_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_STRING}|{_EXACT_NUMBER})*+)({_NUMBER})(?!\s*:)'
)
_SPACE = r"[ \t\r\n]*+"
_PLAIN_INTEGER = r"-?+(?:0|[1-9][0-9]{0,17}+)"
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_VALID_STRING = rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'


def parse_simple_objects(
    text: Column, integer_fields: Sequence[str], string_fields: Sequence[str]
) -> Column:
    """Parse a non-empty JSON array of objects into structs if no type coercion is needed.

    Every member must be one of the given fields and hold a string or an integer of up to 18 digits,
    as declared, so ``from_json`` has nothing to coerce. Returns null for any other input.
    """

    def comma_separated(item_pattern: str) -> str:
        return rf"{_SPACE}{item_pattern}{_SPACE}(?:,{_SPACE}{item_pattern}{_SPACE})*+"

    value_patterns = dict.fromkeys(integer_fields, _PLAIN_INTEGER) | dict.fromkeys(
        string_fields, _VALID_STRING
    )
    member_patterns = (
        f"{re.escape(json.dumps(name))}{_SPACE}:{_SPACE}{pattern}"
        for name, pattern in value_patterns.items()
    )
    objects_pattern = comma_separated(
        r"\{" + comma_separated(f"(?>{'|'.join(member_patterns)})") + r"\}"
    )
    schema_fields = [
        *(f"`{name}`: bigint" for name in integer_fields),
        *(f"`{name}`: string" for name in string_fields),
    ]
    matches_schema = text.rlike(rf"\A{_SPACE}\[{objects_pattern}\]{_SPACE}\z")
    return when(
        matches_schema, from_json(text, f"array<struct<{', '.join(schema_fields)}>>")
    )


def with_tagged_numbers(text: Column, tag: Column) -> Column:
    """Rewrite JSON numbers that could lose precision as strings prefixed with ``tag``.

    Invalid JSON remains invalid.
    """
    replacement = concat(lit('$1"'), tag, lit(':$2"'))
    tagged_text = regexp_replace(text, lit(_UP_TO_ROUNDED_NUMBER), replacement)
    return when(text.rlike(_MAY_BE_ROUNDED), tagged_text).otherwise(text)


def json_type_of(value: Column) -> Column:
    """Return a value's type, such as ``STRING`` or ``BIGINT``; ``VOID`` if missing or null."""
    return coalesce(schema_of_variant(value), lit("VOID"))


def extract_string(value: Column, tag: Column) -> Column:
    """Extract the content of a JSON string; null for any other value."""
    text = value.try_cast("string")
    return when((json_type_of(value) == "STRING") & ~text.startswith(tag), text)


def extract_integer(value: Column, tag: Column) -> Column:
    """Extract a bigint from ``42``, ``42.0``, ``4.2e1`` or ``"42"``; null for any other value."""
    text = value.try_cast("string")
    is_plain_integer = (json_type_of(value) == "BIGINT") | text.rlike(_SIGNED_DIGITS)
    tagged_integer = _is_exact_integer(substring_index(text, ":", -1))
    return when(is_plain_integer, value.try_cast("long")).when(
        text.startswith(tag), tagged_integer
    )


def _is_exact_integer(number: Column) -> Column:
    """Parse as bigint if the exponent leaves no non-zero fractional digits; otherwise null."""
    parts = split(number, "[eE]")
    mantissa = parts[0]
    exponent = zeroifnull(get(parts, 1).try_cast("double"))
    digits = rtrim(replace(mantissa, lit(".")), lit("0"))
    trailing_zeros = (
        length(substring_index(mantissa, ".", 1)) + exponent - length(digits)
    )
    expanded = concat(digits, repeat(lit("0"), trailing_zeros.try_cast("int")))
    return when(digits.isin("", "-"), 0).when(
        trailing_zeros.between(0, 19), expanded.try_cast("long")
    )

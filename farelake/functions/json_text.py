"""Strict JSON object parsing that preserves numeric precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    transform,
    transform_values,
    when,
)

NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Captures the text before the next numeric value (at any nesting depth), then the number itself.
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)((?>{NUMBER}))(?!\s*:)'
# Two Unicode noncharacters, reserved for internal use, that distinguish a quoted number from a string.
_NUMBER_MARKER = "\ufdd0\ufdef"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column) -> Column:
    """Parse the top-level fields into a string map; return null unless the text is exactly one valid JSON object.

    This works around two limitations of ``from_json``. It converts numbers to doubles, so they are quoted before
    parsing. It also ignores anything after the first value, so the input is parsed as the first of two array elements
    to reject trailing text. The second element holds the input length, to detect input that closes the array early.
    """
    length = octet_length(text).cast("string")
    quoted_json = regexp_replace(
        text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    wrapped = concat(lit("["), quoted_json, lit(',{"length":'), length, lit("}]"))

    def unwrap_if_valid(objects: Column) -> Column:
        is_valid = (size(objects) == 2) & (get(objects, 1)["length"] == length)
        return when(
            is_valid,
            transform_values(get(objects, 0), lambda _, value: _unquote_numbers(value)),
        )

    # Bind the parsed value to a lambda argument so it is parsed only once despite being referenced three times.
    return transform(
        array(from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)),
        unwrap_if_valid,
    )[0]


def _unquote_numbers(value: Column) -> Column:
    """Restore the original numeric literals by stripping the markers and any quotes left around nested numbers."""
    for marker in (f'"{_NUMBER_MARKER}', f'{_NUMBER_MARKER}"', _NUMBER_MARKER):
        value = replace(value, lit(marker))
    return value

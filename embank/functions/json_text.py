"""Strict parsing of JSON with an unknown schema.

Objects are parsed as string maps: strings are unquoted, nulls stay null, and all other values are kept as JSON text.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_filter,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    transform_values,
    try_element_at,
    when,
    zip_with,
)

from embank.functions.binding import let
from embank.functions.kernels import canonicalize_json
from embank.functions.maps import has_duplicates, map_from_entries_keep_last
from embank.functions.text import JSON_NUMBER, matches

_OBJECT = "map<string,string>"
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING_MARKER = "$"
_NUMBER_SENTINEL = secrets.token_hex(8)
# Spark parses these numbers as doubles, which rounds them or rewrites them in scientific notation.
_LOSSY_NUMBER_PATTERN = (
    r"[:,\[]\s*+-?+(?:0\.000|[0-9]{8,}+\.|[0-9]++(?:\.[0-9]{9}|(?:\.[0-9]++)?+[eE]))"
)
# Captures everything up to the next number outside a string, then the number if it is in a value position.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|"{_STRING_CONTENT}")*+)({JSON_NUMBER})(?=\s*+[,\]}}])'
)


def _parse_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one valid JSON value of that type.

    ``from_json`` ignores trailing content, so the text is wrapped in an object and followed by a random sentinel key.
    The sentinel is the second key only if the text was a single complete value.
    """
    wrapped = concat(lit('{"body":{"":'), text, lit(f',"{_NUMBER_SENTINEL}":null}}}}'))

    def unwrap(parsed: Column) -> Column:
        body = parsed["body"]
        return when(
            parsed["corrupt"].isNull() & (get(map_keys(body), 1) == _NUMBER_SENTINEL),
            body[""],
        )

    return let(
        from_json(wrapped, f"body map<string,{data_type}>, corrupt string", _STRICT),
        unwrap,
    )


def _parse_with_exact_numbers(
    text: Column, parse: Callable[[Column], Column], restore: Callable[[Column], Column]
) -> Column:
    """Parse JSON, temporarily quoting numbers as sentinel-prefixed strings if the parser could alter any of them."""

    def parse_and_restore(has_lossy_number: Column) -> Column:
        escaped = when(
            has_lossy_number,
            regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'),
        ).otherwise(text)
        return let(
            let(escaped, parse),
            lambda parsed: when(has_lossy_number, restore(parsed)).otherwise(parsed),
        )

    return let(text.rlike(_LOSSY_NUMBER_PATTERN), parse_and_restore)


def _restore_numbers(members: Column) -> Column:
    return transform_values(
        members,
        lambda _, value: regexp_replace(value, f'"?{_NUMBER_SENTINEL}([^"]*)"?', "$1"),
    )


def _mark_strings(text: Column) -> Column:
    """Prefix every string in valid JSON with a marker, to distinguish ``"1"`` from ``1`` after parsing."""
    return regexp_replace(text, f'"({_STRING_CONTENT})"', rf'"\{_STRING_MARKER}$1"')


def _get_last_member(members: Column, key: Column | str) -> Column:
    return try_element_at(
        map_values(map_filter(members, lambda name, _: name == key)), lit(-1)
    )


def _deduplicate_keys(members: Column) -> Column:
    return when(
        has_duplicates(map_keys(members)),
        map_from_entries_keep_last(map_entries(members)),
    ).otherwise(members)


def parse_object_members(text: Column) -> Column:
    """Parse a JSON object into a map, preserving order and duplicate keys. Return null for any other input."""
    return _parse_with_exact_numbers(
        text, lambda escaped: _parse_strict(escaped, _OBJECT), _restore_numbers
    )


def get_string_member(text: Column, members: Column, key: str) -> Column:
    """Return the last value for ``key`` if it is a JSON string. ``members`` must be ``parse_object_members(text)``."""
    marked = _get_last_member(
        from_json(_mark_strings(text), _OBJECT), _STRING_MARKER + key
    )

    def keep_if_string(value: Column) -> Column:
        # Only a value that could also be a number, a boolean or a container needs the second parse.
        is_ambiguous = matches(value, rf'(?s)[\[{{"].*|true|false|{JSON_NUMBER}')
        return when(~is_ambiguous | marked.startswith(_STRING_MARKER), value)

    return let(_get_last_member(members, key), keep_if_string)


def get_member_types(text: Column) -> Column:
    """Return a ``struct<key, is_string>`` for each member of a valid JSON object, in order."""

    def get_member_type(member: Column) -> Column:
        is_string = member["value"].startswith(_STRING_MARKER).alias("is_string")
        return struct(substr(member["key"], lit(2)).alias("key"), is_string)

    return transform(
        map_entries(from_json(_mark_strings(text), _OBJECT)), get_member_type
    )


def looks_like_array(text: Column) -> Column:
    """Check whether the text starts like a JSON array. This cheap pre-check avoids parsing other values."""
    return text.rlike(r"\A\s*\[")


def _parse_elements_with_prefix(text: Column, prefix: str) -> Column:
    """Parse a JSON array, nulling out elements whose marked form does not start with ``prefix``."""
    marked_elements = from_json(_mark_strings(text), "array<string>")
    elements = when(looks_like_array(text), _parse_strict(text, "array<string>"))
    return zip_with(
        elements,
        marked_elements,
        lambda element, marked: when(marked.startswith(prefix), element),
    )


def parse_string_array(text: Column) -> Column:
    """Return the string elements of a JSON array, or null if the text is not a valid array."""
    return F.filter(
        _parse_elements_with_prefix(text, _STRING_MARKER),
        lambda element: element.isNotNull(),
    )


def parse_object_array(text: Column) -> Column:
    """Parse a JSON array into an array of maps, keeping the last value for duplicate keys.

    Non-object elements become null, so positions are preserved. Return null if the text is not a valid array.
    """

    def parse(escaped: Column) -> Column:
        only_objects = when(
            escaped.rlike(r"\A\s*\[\s*[{\]]"),
            _parse_strict(escaped, f"array<{_OBJECT}>"),
        )
        mixed = transform(
            _parse_elements_with_prefix(escaped, "{"),
            lambda element: from_json(element, _OBJECT),
        )
        return transform(coalesce(only_objects, mixed), _deduplicate_keys)

    return _parse_with_exact_numbers(
        text, parse, lambda elements: transform(elements, _restore_numbers)
    )


def is_object_array(text: Column) -> Column:
    """Check whether the text is a valid JSON array whose first element is an object."""
    return (
        text.rlike(r"\A\s*\[\s*\{") & _parse_strict(text, "array<string>").isNotNull()
    )


def canonicalize(texts: Column) -> Column:
    """Canonicalize the JSON strings in an array so that equivalent values compare equal."""
    return arrow_udf(canonicalize_json, "array<string>")(texts)


def json_equals(a: Column, b: Column) -> Column:
    """Check whether two strings are both null, equal, or equivalent JSON. Only unequal strings are sent to Python."""
    canonical = canonicalize(when(a != b, array(a, b)))
    return a.eqNullSafe(b) | (size(array_distinct(canonical)) == 1).eqNullSafe(True)

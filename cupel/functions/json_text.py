"""Strict parsing of JSON stored in string columns.

``from_json`` alone is too permissive for input validation: it ignores anything after the first
value, accepts an object where an array is expected, and returns partial results for malformed JSON.
These functions accept a string only if all of it is exactly one valid JSON value. The only
exception is :func:`parse_object`, which skips the trailing content check to halve the cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.binding import let

JSON_WHITESPACE = " \t\r\n"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "damaged",
}
_START_MARKER = "~value~"


def _parse_with_markers(text: Column, value_type: str) -> Column:
    """Parse the text into a one-element array, or return null if it is not a single value of ``value_type``.

    The text is wrapped between two marker keys. Trailing content either fails the parse or adds
    a key between the markers. The end marker is a hash of the text, so the input cannot
    spoof it.
    """

    def unwrap(result: Column, end_marker: Column) -> Column:
        wrapper = result["fence"]
        is_valid = result["damaged"].isNull() & (
            F.map_keys(wrapper) == F.array(F.lit(_START_MARKER), end_marker)
        )
        return F.when(is_valid, F.array(wrapper[_START_MARKER]))

    def parse(value: Column) -> Column:
        end_marker = F.xxhash64(value).cast("string")
        document = F.concat(
            F.lit(f'{{"fence":{{"{_START_MARKER}":'),
            value,
            F.lit(',"'),
            end_marker,
            F.lit('":null}}'),
        )
        parsed = F.from_json(
            document,
            f"fence map<string, {value_type}>, damaged string",
            _STRICT_JSON_OPTIONS,
        )
        return let(parsed, lambda result: unwrap(result, end_marker))

    return let(text, parse)


def record_type(fields: Sequence[str]) -> str:
    """Build an all-string struct DDL that fits any JSON object. Strings are decoded; other values become compact JSON."""
    return f"struct<{', '.join(f'`{name.replace('`', '``')}`: string' for name in fields)}>"


def parse_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` from the leading JSON object in the text. Access them with :func:`object_field`."""
    return F.from_json(text, record_type([*fields, "damaged"]), _STRICT_JSON_OPTIONS)


def object_field(parsed: Column, name: str) -> Column:
    """Return a field of a :func:`parse_object` result, or null if any part of the object is malformed."""
    return F.when(parsed["damaged"].isNull(), parsed[name])


def parse_value(text: Column, value_type: str) -> Column:
    """Parse the text as ``value_type``, or return null if it is invalid JSON or has a different type."""
    return _parse_with_markers(text, value_type)[0]


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value. False for null."""
    return _parse_with_markers(text, "string").isNotNull()


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object. False for null."""
    return parse_value(text, "struct<>").isNotNull()


def is_blank_json(text: Column) -> Column:
    """Check whether the text is null or contains only JSON whitespace."""
    return text.isNull() | (F.btrim(text, F.lit(JSON_WHITESPACE)) == "")


def parse_records(text: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON array into structs of strings, or return null if any element is not an object."""
    elements = parse_value(text, f"array<{record_type(fields)}>")
    return let(
        elements, lambda records: F.when(F.forall(records, F.isnotnull), records)
    )


def get_record_keys(text: Column) -> Column:
    """Return the distinct keys of each element of a JSON array, or null if any element is not an object."""
    keys_per_record = F.transform(
        parse_value(text, "array<map<string, string>>"),
        lambda record: F.array_distinct(F.map_keys(record)),
    )
    return let(
        keys_per_record,
        lambda key_arrays: F.when(F.forall(key_arrays, F.isnotnull), key_arrays),
    )


def parse_typed(text: Column, fields: Sequence[str]) -> Column:
    """Parse an object's ``fields``, retaining JSON types for :func:`get_strict_boolean` and :func:`get_strict_string`."""
    return parse_value(
        _add_string_markers(text), record_type([f" {name}" for name in fields])
    ).cast(record_type(fields))


def get_strict_boolean(value: Column) -> Column:
    """Return a typed field's value if it is a JSON boolean, or null for anything else, such as ``"true"`` or ``1``."""
    return F.when(value == "true", True).when(value == "false", False)


def get_strict_string(value: Column) -> Column:
    """Return a typed field's value if it is a JSON string, otherwise null."""
    return F.when(value.startswith(" "), _strip_string_markers(value))


def may_contain_quoted_boolean(text: Column) -> Column:
    """Check whether the JSON may contain a quoted boolean. If not, :func:`get_strict_boolean` is safe on untyped fields."""
    return text.contains('true"') | text.contains('false"') | text.contains(r"\u00")


def get_object_keys(text: Column) -> Column:
    """Return the distinct top-level keys of a JSON object, or null for any other input."""
    return F.array_distinct(F.map_keys(parse_value(text, "map<string, string>")))


def members(text: Column) -> Column:
    """Return a JSON object's members, keeping the last of any duplicate keys, or null for any other input.

    Access each member with :func:`member_name`, :func:`member_kind` and :func:`member_text`.
    """
    return let(
        F.map_entries(parse_value(_add_string_markers(text), "map<string, string>")),
        _deduplicate_entries,
    )


def member_name(member: Column) -> Column:
    """Return the decoded key of a :func:`members` entry."""
    return _strip_string_markers(member["key"])


def member_text(member: Column) -> Column:
    """Return the value of a :func:`members` entry. Strings are decoded; other values become compact JSON."""
    return _strip_string_markers(member["value"])


def member_kind(member: Column) -> Column:
    """Return the type name of a :func:`members` entry: null, boolean, integer, fraction, string, array or object."""
    value = member["value"]
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+$"), "integer")
        .otherwise("fraction")
    )


def object_texts(text: Column) -> Column:
    """Return the objects in a JSON array as JSON strings, treating a top-level object as a one-element array."""
    array_json = F.when(text.rlike(r"\A\s*\["), text).when(
        is_object(text), F.concat(F.lit("["), text, F.lit("]"))
    )
    elements = parse_value(_add_string_markers(array_json), "array<string>")
    return F.transform(
        F.filter(elements, lambda element: element.startswith("{")),
        _strip_string_markers,
    )


def _add_string_markers(text: Column) -> Column:
    """Insert a marker space after every double quote so that each JSON string starts with one.

    The marker distinguishes ``"7"`` from ``7`` when both are parsed as strings. Escapes are normalized first
    to expose Unicode-escaped quotes, so :func:`_strip_string_markers` removes exactly the inserted spaces.
    """
    for old, new in ((r"\\", r"\u005c"), (r"\u0022", r"\""), ('"', '" ')):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _strip_string_markers(value: Column) -> Column:
    """Remove the markers inserted by :func:`_add_string_markers` from a parsed key or value."""
    return F.replace(
        F.substr(value, value.startswith(" ").cast("int") + 1), F.lit('" '), F.lit('"')
    )


def _deduplicate_entries(entries: Column) -> Column:
    def keep_last_per_key(sorted_entries: Column) -> Column:
        last_entries = F.filter(
            sorted_entries,
            lambda x, i: ~x["name"].eqNullSafe(F.get(sorted_entries, i + 1)["name"]),
        )
        return last_entries["entry"]

    indexed_entries = F.transform(
        entries,
        lambda entry, i: F.struct(entry["key"].alias("name"), i, entry.alias("entry")),
    )
    has_unique_keys = F.size(F.array_distinct(entries["key"])) == F.size(entries)
    return F.when(has_unique_keys, entries).otherwise(
        let(F.sort_array(indexed_entries), keep_last_per_key)
    )

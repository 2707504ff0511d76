"""Strict JSON object parsing that distinguishes missing, null and wrongly typed fields.

Spark can read any JSON value as a string, but then cannot distinguish the string "{}" from an empty
object. Every string, including keys, is therefore prefixed before parsing, so that a value's first
character identifies its type. Unlike the VARIANT type, this accepts duplicate keys and uses the
last value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_OBJECT_SCHEMA = "map<string, string>"
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_PREFIX = "s"
_NULL = "null"


def parse_object(text: Column | str) -> Column:
    """Parse `text` into a map for `get_path`; null unless it is exactly one JSON object."""
    # Spark ignores anything after the first value. To detect trailing content, append a sentinel
    # element containing the input's own hash, which the input itself cannot forge.
    digest = F.sha2(text, 256)
    prefixed = F.regexp_replace(text, _STRING, f'"{_STRING_PREFIX}$1')
    wrapped = F.concat(
        F.lit('{"items":['), prefixed, F.lit(',{"seal":"'), digest, F.lit('"}]}')
    )

    def extract_object(parsed: Column) -> Column:
        has_sentinel = (
            F.try_element_at(F.get(parsed["items"], 1), F.lit("seal")) == digest
        )
        return F.when(
            parsed["unreadable"].isNull() & has_sentinel, F.get(parsed["items"], 0)
        )

    parsed = F.from_json(
        wrapped, f"items array<{_OBJECT_SCHEMA}>, unreadable string", _STRICT_OPTIONS
    )
    return F.get(F.transform(F.array(parsed), extract_object), 0)


def get_path(json_object: Column, path: str) -> Column:
    """Return the encoded value at a dotted path, for the helpers below; null only if missing."""
    key, _, subpath = path.partition(".")
    matches = F.filter(
        F.map_entries(json_object), lambda entry: entry["key"] == _STRING_PREFIX + key
    )
    values = F.transform(
        matches, lambda entry: F.coalesce(entry["value"], F.lit(_NULL))
    )
    value = F.try_element_at(values, F.lit(-1))
    return (
        get_path(F.from_json(F.when(is_object(value), value), _OBJECT_SCHEMA), subpath)
        if subpath
        else value
    )


def is_object(value: Column) -> Column:
    """Return true if the value is a JSON object; null if it is missing."""
    return value.startswith("{")


def is_empty(value: Column) -> Column:
    """Return true if the value is missing, a JSON null or an empty string."""
    return value.isNull() | value.isin(_NULL, _STRING_PREFIX)


def scalar_text(value: Column) -> Column:
    """Convert a JSON string, number or boolean to a string. Other types return null."""
    is_scalar = ~F.substring(value, 1, 1).isin("{", "[") & (value != _NULL)
    return F.when(value.startswith(_STRING_PREFIX), F.substr(value, F.lit(2))).when(
        is_scalar, value
    )


def scalar_texts(value: Column) -> Column:
    """Apply `scalar_text` to each element of a JSON array.

    A scalar returns a single-element array, and any other value returns an empty array.
    """
    elements = F.transform(F.from_json(value, "array<string>"), scalar_text)
    scalar_as_array = F.array_compact(F.array(scalar_text(value)))
    return F.when(value.startswith("["), elements).otherwise(scalar_as_array)

"""Typed access to fields of JSON-lines records.

Each line is parsed once into a VARIANT with ``try_parse_json``; a line that
is not valid JSON (truncated, plain text, empty) parses to null.  Only JSON
objects count as records.  Field types are checked on the parsed value, so an
age written as ``"18"`` or ``18.5`` is not taken for the integer 18.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Follows the line in an array; it is only found there if the line is one whole value.
END_MARK = "end-of-line-7f3a9c"


def json_object(line: Column) -> Column:
    """The parsed line when it is one JSON object and nothing else, else null.

    The parser stops after a complete value, so the line is parsed inside an
    array that must go on with a mark right after it.
    """
    both = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{END_MARK}"]')))
    value = F.try_variant_get(both, "$[0]", "variant")
    whole = F.try_variant_get(both, "$[1]", "string") == END_MARK
    return F.when(whole & F.schema_of_variant(value).startswith("OBJECT"), value)


def _field(obj: Column, key: str) -> Column:
    return F.try_variant_get(obj, f"$.{key}", "variant")


def json_int(obj: Column, key: str) -> Column:
    """A JSON integer field as BIGINT; null when absent, null or of another type."""
    field = _field(obj, key)
    return F.when(
        F.schema_of_variant(field) == "BIGINT", F.try_variant_get(obj, f"$.{key}", "bigint")
    )


def json_string(obj: Column, key: str) -> Column:
    """A JSON string field; null when absent, null or of another type."""
    field = _field(obj, key)
    return F.when(
        F.schema_of_variant(field) == "STRING", F.try_variant_get(obj, f"$.{key}", "string")
    )


def json_string_array(obj: Column, key: str) -> Column:
    """An array field as ARRAY<STRING>; null when absent or not an array."""
    field = _field(obj, key)
    return F.when(
        F.schema_of_variant(field).startswith("ARRAY"),
        F.try_variant_get(obj, f"$.{key}", "array<string>"),
    )


def json_type(value: Column, line: Column, key: Column) -> Column:
    """Type of a field's parsed ``value``: string, integer, fraction, boolean, null, object or array.

    A number is an integer if it is written without fraction and exponent.  The parser
    drops that for very large ones, so these are looked up in the ``line``.
    """
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    written = F.get(F.map_values(F.map_filter(
        F.from_json(line, "map<string,string>"), lambda name, _: name == key
    )), 0)
    named = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "VOID": "null",
             "OBJECT": "object", "ARRAY": "array"}
    out = F.when(written.rlike(r"\A-?[0-9]+\z"), "integer").otherwise("fraction")
    for name, shown in named.items():
        out = F.when(kind == name, shown).otherwise(out)
    return out

"""Strict JSON parsing that does not raise on malformed input."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    schema_of_variant,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# End marker and corrupt record field names, randomized to avoid collisions with input keys.
_END, _COMPLAINT = (
    f"{prefix}_{secrets.token_hex(12)}" for prefix in ("end", "complaint")
)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is a single complete JSON object with no trailing content.

    Spark's parsers ignore anything after the first value. To detect trailing content, the text is wrapped in
    an array and is valid only if the parser finds the end marker as the second and last element. No values
    are converted, so this check is much cheaper than a full parse.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_END}":true}}]'))
    markers = from_json(
        wrapped, f"array<struct<{_END}:boolean>>", _STRICT_JSON_OPTIONS
    )[_END]
    is_complete = text.rlike(r"\A\s*\{") & (markers == array(lit(None), lit(True)))
    return coalesce(is_complete, lit(False))


def parse_json(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct, returning null if invalid. Fields with a type mismatch become null."""
    return when(is_json_object(text), from_json(text, schema, _STRICT_JSON_OPTIONS))


def parse_json_elementwise(text: Column, schema: str) -> Column:
    """Parse valid JSON, replacing only the non-numeric elements of an ``array<double>`` with null.

    ``from_json`` would discard the whole array. Parsing the elements as strings and casting them avoids this,
    but is several times slower, so it is only a fallback for records that ``from_json`` flags as corrupt.
    """
    fallback = from_json(
        text, schema.replace("array<double>", "array<string>")
    ).try_cast(f"struct<{schema}>")

    def apply_fallback(parsed: Column) -> Column:
        return when(
            parsed[_COMPLAINT].isNull(), parsed.dropFields(_COMPLAINT)
        ).otherwise(fallback)

    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _COMPLAINT}
    return transform(
        array(from_json(text, f"{schema}, {_COMPLAINT} string", options)),
        apply_fallback,
    )[0]


def json_integer(value: Column) -> Column:
    """Extract a JSON integer from a variant. Return null for other types, including ``"3"`` and ``3.0``."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant. Return null for other types."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))

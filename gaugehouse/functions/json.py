"""Strict JSON parsing and field access.

Parsing with an explicit schema is fast, but only reveals whether a document conforms. A variant preserves the source
type of every value, so it can also explain why a document fails validation.
"""

from collections.abc import Callable
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

# By default Spark accepts single quotes and NaN, which are invalid JSON, and turns a field of the wrong type into null.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}

# Field names for the envelope that wraps the input. They are randomized per process so that payloads cannot spoof them.
_VALUES, _END_MARKER = (f"_{token_hex(12)}" for _ in range(2))


def parse_with_schema(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object into a struct with the given fields, such as `a: int, b: string`.

    Returns null if the text is not exactly one object, or if a declared field has the wrong type.
    """
    return _parse_single_value(
        text,
        f"struct<{fields_ddl}, {_END_MARKER}: boolean>",
        lambda value: value[_END_MARKER],
    )


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a variant. Returns null if the text is not exactly one object."""
    parsed = _parse_single_value(
        text, "variant", lambda value: get_field(value, f".{_END_MARKER}", "boolean")
    )
    return F.when(text.rlike(r"^\s*\{"), parsed)


def _parse_single_value(
    text: Column, sql_type: str, is_end_marker: Callable[[Column], Column]
) -> Column:
    """Parse a single JSON value, returning null if there is trailing content.

    Spark's parser stops after the first value and ignores the rest. To detect trailing content, the text is parsed
    as the first element of an array that must have exactly two, the second being an end marker.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_VALUES}": ['), text, F.lit(f', {{"{_END_MARKER}": true}}]}}')
    )
    parsed = F.from_json(
        wrapped, f"{_VALUES} array<{sql_type}>, _misfit string", _STRICT_JSON_OPTIONS
    )

    def unwrap(envelope: Column) -> Column:
        values = envelope[_VALUES]
        is_single_value = (F.array_size(values) == 2) & is_end_marker(F.get(values, 1))
        return F.when(envelope["_misfit"].isNull() & is_single_value, values[0])

    # Bind the parsed JSON to a lambda argument so it is evaluated once, however often it is referenced.
    return F.transform(F.array(parsed), unwrap)[0]


def get_field(value: Column | str, path: str, sql_type: str = "variant") -> Column:
    """Return the value at a path such as `.a.b`, or null if it is missing, under a non-object or of the wrong type."""
    return F.try_variant_get(value, f"${path}", sql_type)


def json_type(value: Column) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'boolean', 'number' or 'null' (also for missing values)."""
    type_prefix = F.substring(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), 1, 2
    )
    type_names = F.expr(
        "map('VO', 'null', 'ST', 'string', 'OB', 'object', 'AR', 'array', 'BO', 'boolean')"
    )
    return F.coalesce(F.try_element_at(type_names, type_prefix), F.lit("number"))


def has_type_mismatch(value: Column, expected_type: str) -> Column:
    """Check whether a value is neither null nor of the expected JSON type."""
    return ~json_type(value).isin(expected_type, "null")


def as_text(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

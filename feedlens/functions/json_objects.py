"""Strict parsing of JSON objects with an explicit schema."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The sentinel key is random so that input data cannot forge it.
_SENTINEL = f"s{secrets.token_hex(8)}"


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap ``text`` in a JSON array that ends with a sentinel, to detect trailing content.

    The sentinel is the second element only if ``text`` is a single JSON value. Without it, Spark
    would stop at the first closing brace and ignore the rest.
    """
    return F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )


def _null_if_nested(text: Column, field: StructField, value: Column) -> Column:
    """Null out an object or array in a string field, which Spark would return as JSON text."""
    if not isinstance(field.dataType, StringType):
        return value
    variant = F.from_json(text, f"`{field.name}` variant")[field.name]
    looks_nested = value.startswith("{") | value.startswith("[")
    return F.when(~looks_nested | (F.schema_of_variant(variant) == "STRING"), value)


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse ``text`` into a struct with the DDL ``schema``, or null if it is not one JSON object.

    Keys are case-sensitive. Numbers and booleans in string fields are converted to strings. Other
    type mismatches, missing keys and JSON nulls produce a null field without affecting the others.
    Only records with a mismatch are reparsed, to distinguish type errors from syntax errors.
    """
    wrapped = _wrap_with_sentinel(text)
    fields = StructType.fromDDL(schema).fields
    typed = F.from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{schema}, {_SENTINEL} boolean>>, misfit string",
        {**_STANDARD_JSON, "columnNameOfCorruptRecord": "misfit"},
    )
    untyped = F.from_json(
        wrapped, f"{_SENTINEL} array<struct<{_SENTINEL} boolean>>", _STANDARD_JSON
    )
    # Spark resolves field names case-insensitively, so access the fields by position.
    positional_ddl = ", ".join(
        f"_{i} {field.dataType.simpleString()}" for i, field in enumerate(fields)
    )

    def extract_valid_object(parsed: Column) -> Column:
        body = F.get(parsed[_SENTINEL], 0).cast(
            f"struct<{positional_ddl}, seal boolean>"
        )
        has_valid_syntax = (
            parsed["misfit"].isNull() | F.get(untyped[_SENTINEL], 1)[_SENTINEL]
        )
        is_one_object = (
            body.isNotNull() & F.get(parsed[_SENTINEL], 1)[_SENTINEL] & has_valid_syntax
        )
        values = [
            _null_if_nested(text, field, body[f"_{i}"]).alias(field.name)
            for i, field in enumerate(fields)
        ]
        return F.when(is_one_object, F.struct(*values))

    return F.transform(F.array(typed), extract_valid_object)[0]


def string_or_default(text: Column, key: str, parsed: Column, default: str) -> Column:
    """Return ``parsed``, falling back to "null" for JSON null or ``default`` for a missing key."""
    has_key = F.array_contains(F.json_object_keys(text), key)
    return F.coalesce(parsed, F.when(has_key, "null").otherwise(default))

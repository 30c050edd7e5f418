"""Helpers over VARIANT values extracted from JSON with a fixed schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: no single quotes and no bare NaN or Infinity.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The key that marks the end of the text.
END = "_end_of_text"


def json_objects(text: Column, fields: str) -> Column:
    """The JSON objects that make up ``text``, as an array; null or empty for anything else.

    Read as the inside of an array that ends with a hash of the text, so that
    text after an object is an error instead of being skipped, also where it
    closes the array.  Use :func:`only_object` on the result.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}": '), F.xxhash64(text).cast("string"), F.lit("}]")),
                       f"array<struct<{fields}, {END}: bigint>>", JSON_OPTIONS)


def only_object(objects: Column, text: Column) -> Column:
    """The single object that ``text`` was read as; null if there is none or more than one."""
    ends = F.get(objects, F.lit(1))[END] == F.xxhash64(text)
    return F.when((F.size(objects) == 2) & ends, F.get(objects, F.lit(0)))


def json_kind(variant: Column) -> Column:
    """The JSON kind of a variant: 'string', 'integer', 'number', 'boolean',
    'null', 'object', 'array', or null when the key is absent."""
    s = F.schema_of_variant(variant)
    return (F.when(variant.isNull(), F.lit(None))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BIGINT", F.lit("integer"))
            .when(s.startswith("DECIMAL") | (s == "DOUBLE") | (s == "FLOAT"), F.lit("number"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "VOID", F.lit("null"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("other")))

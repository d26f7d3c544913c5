"""Typed access to JSON messages through Spark's VARIANT type.

A message is parsed once with ``try_parse_json``; each field is then read with
``variant_get`` and its JSON type checked with ``schema_of_variant``, so a quoted
number is told apart from a number without any Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def parse(text: Column) -> Column:
    """VARIANT for a JSON text; NULL when the text is null or not one valid JSON value.

    The parser stops after the first value.  Inside an array, text after it is an error or another
    element; a text that closes the array itself fails inside an object.
    """
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    one = F.variant_get(items, "$[1]", "variant").isNull()
    closes = F.contains(text, F.lit("]")) & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNull()
    return F.when(one & ~closes, F.variant_get(items, "$[0]", "variant"))


# Everything up to a number that is not inside a string, and the number.
_NUMBER = r'(\G(?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse_number_texts(text: Column) -> Column:
    """VARIANT for a valid JSON text in which each number is an object that holds its text as ``n``."""
    return F.try_parse_json(F.regexp_replace(text, _NUMBER, '$1{"n":"$2"}'))


def field(v: Column, name: str) -> Column:
    """The raw VARIANT of top-level field ``name`` (SQL NULL when absent)."""
    return F.variant_get(v, f"$.{name}", "variant")


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), VOID..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return json_type(v).startswith("OBJECT<")


def is_absent_or_null(t: Column) -> Column:
    """True for a missing field (SQL NULL type) or a JSON null (VOID)."""
    return t.isNull() | (t == F.lit("VOID"))


def is_integral(t: Column) -> Column:
    return t.isin(*INTEGRAL)


def is_number(t: Column) -> Column:
    return t.isin(*INTEGRAL, "DOUBLE", "FLOAT") | t.startswith("DECIMAL(")


def is_string(t: Column) -> Column:
    return t == F.lit("STRING")

"""JSON inspection through Spark's VARIANT type, so member types are never guessed.

``try_parse_json`` keeps each member's JSON type: a string "4" and a number 4
stay different, and numbers written with a fraction or an exponent are stored as
decimals or doubles rather than integers.  Malformed text parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """The parsed VARIANT of ``text``, or null when it is not one valid JSON value and nothing else.

    The parser stops after the first value.  Text after it breaks the text as a list's only
    element or as an object's member.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = listed.isNotNull() & member.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_parse_json(text))


def member(v: Column, name: str) -> Column:
    """The member ``name`` of an object as VARIANT; SQL null when it is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(v: Column) -> Column:
    """The JSON type of a VARIANT: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(...), DOUBLE, BOOLEAN or VOID."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def string_value(v: Column) -> Column:
    """The value of a JSON string (escapes decoded), else null."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def integer_value(v: Column, kind: str = "int") -> Column:
    """A JSON integer written without fraction or exponent that fits ``kind``, else null."""
    return F.when(json_type(v) == "BIGINT", F.try_variant_get(v, "$", kind))


def number_value(v: Column) -> Column:
    """Any JSON number as a double, else null."""
    t = json_type(v)
    numeric = (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL") | (t == "FLOAT")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))

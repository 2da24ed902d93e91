"""Strict JSON field typing through Spark's VARIANT type.

Spark's JSON reader quietly turns numbers and objects into text for string
fields, so it cannot tell a wrong JSON type from a right one.  Parsing into a
VARIANT keeps the JSON type of every value; these helpers check it per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON value classes a declared field accepts (VOID is a JSON null).
STRING = "string"
NUMBER = "number"     # any JSON number
INTEGER = "integer"   # a JSON number without fraction or exponent, in BIGINT range
BOOLEAN = "boolean"
OBJECT = "object"
NUMBER_ARRAY = "number_array"
STRING_OR_INTEGER = "string_or_integer"

_TYPE_PATTERNS = {
    STRING: "^(STRING|VOID)$",
    NUMBER: "^(BIGINT|DOUBLE|DECIMAL\\(\\d+,\\d+\\)|VOID)$",
    INTEGER: "^(BIGINT|VOID)$",
    STRING_OR_INTEGER: "^(STRING|BIGINT|VOID)$",
    BOOLEAN: "^(BOOLEAN|VOID)$",
    OBJECT: "^(OBJECT<.*>|VOID)$",
    NUMBER_ARRAY: "^(ARRAY<(BIGINT|DOUBLE|DECIMAL\\(\\d+,\\d+\\)|VOID)>|VOID)$",
}


def parse_variant(text: Column) -> Column:
    """VARIANT of text that is one JSON value; null for anything else.

    The parser stops after the first value and would accept whatever follows.
    So the text is parsed as the first element of an array whose second is the
    text's own hash: only a single value leaves the hash in that place.
    """
    seal = F.sha2(text, 256)
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')))
    return F.when(F.try_variant_get(sealed, "$[1]", "string") == seal,
                  F.variant_get(sealed, "$[0]", "variant"))


def variant_type(v: Column, path: str = "$") -> Column:
    """Type name of the value at ``path``; null when the path is absent."""
    if path == "$":
        return F.schema_of_variant(v)
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(variant_type(v).startswith("OBJECT<"), F.lit(False))


def field_type_ok(v: Column, path: str, kind: str) -> Column:
    """True when the field is absent, null, or of the declared JSON kind."""
    t = variant_type(v, path)
    return t.isNull() | t.rlike(_TYPE_PATTERNS[kind])


def all_types_ok(v: Column, spec: dict[str, str]) -> Column:
    ok = F.lit(True)
    for path, kind in spec.items():
        ok = ok & field_type_ok(v, path, kind)
    return ok


_SQL_TYPES = {STRING: "string", NUMBER: "double", INTEGER: "bigint", BOOLEAN: "boolean",
              NUMBER_ARRAY: "array<double>"}


def get_field(v: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(v, path, _SQL_TYPES[kind])

"""JSON type tests on Spark VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading word of schema_of_variant's type name -> JSON kind.
_KIND_OF_TYPE = {
    "TINYINT": "number", "SMALLINT": "number", "INT": "number", "BIGINT": "number",
    "FLOAT": "number", "DOUBLE": "number", "DECIMAL": "number",
    "STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array",
}


def _kind_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in _KIND_OF_TYPE.items() for x in kv])


def json_kind(v: Column) -> Column:
    """JSON type of a variant: number, string, boolean, null, object, array; 'absent' for SQL NULL.

    schema_of_variant is evaluated once and its leading word looked up in a map.
    """
    base = F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)
    return F.when(v.isNull(), F.lit("absent")).otherwise(
        F.coalesce(F.try_element_at(_kind_map(), base), F.lit("other")))


def as_object(v: Column) -> Column:
    """The variant as map<string, variant> when it is a JSON object, else NULL."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """The variant as array<variant> when it is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def field(v: Column, key: str) -> Column:
    """Value under ``key`` of an object as variant; SQL NULL when absent (JSON null stays a value)."""
    return F.variant_get(v, f"$['{key}']", "variant")


def string_value(v: Column) -> Column:
    """The text of a JSON string, NULL for any other kind."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def number_value(v: Column) -> Column:
    """A JSON number as double (never a boolean or a numeric string), else NULL."""
    return F.when(json_kind(v) == "number", F.try_variant_get(v, "$", "double"))

"""JSON document helpers on Spark's VARIANT type: parse once, then test and read fields.

A document is parsed with ``try_parse_json`` (NULL when it is not valid JSON). Field kinds
come from ``schema_of_variant``, which tells a number from numeric text, so a payload whose
measure holds ``"25.0"`` can be rejected while ``25.0`` is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.numeric import col

_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def parse(c: Column | str) -> Column:
    return F.try_parse_json(col(c))


def path(key: str) -> str:
    """A variant path for one top-level key, quoting keys such as ``soil_moisture_%``."""
    return "$['" + key.replace("'", "\\'") + "']"


def field(v: Column, p: str) -> Column:
    """The variant at path ``p``; SQL NULL when the path is absent."""
    return F.try_variant_get(v, p, "variant")


def kind(v: Column) -> Column:
    """'absent', 'null', 'number', 'string', 'object', 'array' or 'boolean' of a variant."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(t == "VOID", F.lit("null"))
        .when(t.rlike(_NUMBER_TYPES), F.lit("number"))
        .when(t == "STRING", F.lit("string"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("boolean"))
    )


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def as_double(v: Column, p: str) -> Column:
    """The number at ``p`` as a double; NULL when absent, JSON null or not a number."""
    f = field(v, p)
    return F.when(kind(f) == "number", F.try_variant_get(f, "$", "double"))


def as_text(v: Column, p: str) -> Column:
    """The value at ``p`` as text (a number in decimal); NULL when absent or JSON null."""
    return F.try_variant_get(v, p, "string")


def number_or_numeric_text(v: Column, p: str) -> Column:
    """A number, or text that reads as a number, as a double; NULL otherwise."""
    f = field(v, p)
    k = kind(f)
    return (
        F.when(k == "number", F.try_variant_get(f, "$", "double"))
        .when(k == "string", F.try_variant_get(f, "$", "string").try_cast("double"))
    )

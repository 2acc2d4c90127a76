"""Reading fields out of JSON text with Spark's variant type.

Text is parsed once per row with ``try_parse_json``; fields are then looked
up in the binary variant. Looking a path up as ``variant`` tells an absent
key (SQL NULL) apart from an explicit JSON null (a variant null), which the
payload rules depend on. ``schema_of_variant`` of a single value names its
JSON type (``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``STRING``, ``BOOLEAN``,
``VOID`` for null, ``OBJECT<...>``, ``ARRAY<...>``).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


_MARK = "end of text"
_NUMERIC_TEXT = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def parse_object(text: Column) -> Column:
    """The parsed variant when the text is exactly one JSON object, else NULL.

    The parser stops after the first value and ignores what follows. So the text
    is parsed as the first of two list elements: only if the second one is the
    mark that stands there, and nothing comes after it, was the text one value.
    If a key repeats, its last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", True)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]')))
    whole = F.transform(
        F.array(listed),
        lambda v: F.when(
            (F.try_variant_get(v, "$[1]", "string") == _MARK) & lookup(v, "$[2]").isNull(), lookup(v, "$[0]")
        ),
    )
    return F.when(text.rlike(r"^\s*\{"), F.get(whole, F.lit(0)))


def lookup(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant: NULL when absent, variant null when null."""
    return F.try_variant_get(v, path, "variant")


def json_kind(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path``; NULL when the path is absent."""
    return F.schema_of_variant(lookup(v, path))


def is_present(v: Column, path: str) -> Column:
    return lookup(v, path).isNotNull()


def is_json_null(v: Column, path: str) -> Column:
    return F.coalesce(F.is_variant_null(lookup(v, path)), F.lit(False))


def is_object(v: Column, path: str) -> Column:
    return F.coalesce(json_kind(v, path).startswith("OBJECT"), F.lit(False))


def is_array(v: Column, path: str) -> Column:
    return F.coalesce(json_kind(v, path).startswith("ARRAY"), F.lit(False))


def strict_field(v: Column, path: str, kind: str) -> Column:
    """Value at ``path`` only when its JSON type fits ``kind`` exactly, else NULL.

    ``bigint`` accepts JSON integers only; ``double`` accepts any JSON number;
    ``string`` accepts JSON strings only; ``boolean`` accepts true/false only.
    Quoted numbers and numbers with a fraction for integers do not fit.
    """
    # Each check names the type once, so the lookup runs once per field even
    # where Spark does not eliminate repeated subexpressions.
    k = json_kind(v, path)
    if kind == "bigint":
        ok = k == "BIGINT"
    elif kind == "double":
        ok = k.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    elif kind == "string":
        ok = k == "STRING"
    elif kind == "boolean":
        ok = k == "BOOLEAN"
    else:
        raise ValueError(kind)
    return F.when(ok, F.try_variant_get(v, path, kind))


def lenient_field(v: Column, path: str, kind: str, default) -> Column:
    """Value at ``path`` read the way a dynamic client reads it.

    Absent key or absent parent gives ``default``; an explicit JSON null gives
    NULL; numeric text is read as its number, and a number as its text; other
    values (true and false, objects, lists, text such as ``70d``) give NULL.
    """
    found = json_kind(v, path)
    number = found.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    text = found == "STRING"
    readable = text if kind == "string" else text & F.try_variant_get(v, path, "string").rlike(_NUMERIC_TEXT)
    return F.when(found.isNull(), F.lit(default)).when(number | readable, F.try_variant_get(v, path, kind))

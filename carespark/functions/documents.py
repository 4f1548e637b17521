"""Parse texts that must hold exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_END = "‡end of text‡"
# Standard JSON only, with strings of any length.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": "2147483647"}


def one_object(text: Column, fields: str = "resourceType string") -> Column:
    """The named ``fields`` (DDL) of a text that is exactly one JSON object; NULL for any other text.

    The parser stops after the first value.  Inside a list with an end marker,
    whatever follows the value shows, as the marker is then not the second and
    last item.  Only single fields of type VARIANT are limited in size (128 MB),
    the text is not.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]')), f"array<struct<{_colons(fields)},`{_END}`:boolean>>", _STRICT)

    def alone(items: Column) -> Column:
        return F.when((F.size(items) == 2) & F.get(items, F.lit(1)).getField(_END), F.get(items, F.lit(0)).dropFields(f"`{_END}`"))

    return F.get(F.transform(F.array(listed), alone), F.lit(0))


def _colons(fields: str) -> str:
    """Top-level fields in the spelling of a struct type: ``id string, x int`` as ``id:string,x:int``."""
    return StructType.fromDDL(fields).simpleString()[len("struct<") : -1]


def is_one_value(text: Column) -> Column:
    """True when the text is exactly one JSON value, object or not."""
    other = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))

    def alone(items: Column) -> Column:
        return F.try_variant_get(items, "$[1]", "string").eqNullSafe(F.lit(_END)) & F.try_variant_get(items, "$[2]", "variant").isNull()

    return F.when(text.rlike(r"^\s*\{"), one_object(text).isNotNull()).otherwise(F.coalesce(F.get(F.transform(F.array(other), alone), F.lit(0)), F.lit(False)))


def with_parsed(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add a parsed column that later steps read many times and filters do not repeat.

    The optimizer copies an expression into every filter and column above it,
    but not past a generated column.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))

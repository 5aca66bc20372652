"""Parsing and validation of scoring request bodies, JVM-side.

Bodies are parsed with ``try_parse_json`` (strict JSON: NaN and Infinity
tokens, truncated text and duplicate keys give NULL) and read through
``try_variant_get`` as ``map<string,string>``: every JSON value arrives as
its text (numbers as written, strings unquoted, NULL for JSON null), so one
parse serves both the shape checks and the numeric reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def with_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once per row, however many later columns and filters use them.

    Spark may copy the expression of a plain column to each place that uses it, and so
    parse a body dozens of times.  It copies nothing out of an exploded array.
    """
    cells = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.explode(F.array(cells)).alias("_once")).select(*df.columns, "_once.*")


def parsed(body: Column | str = "body") -> Column:
    c = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(c)


def object_map(variant: Column, path: str = "$") -> Column:
    """The JSON object at ``path`` as map<string,string>; NULL when not an object."""
    return F.try_variant_get(variant, path, "map<string,string>")


# A cast alone would also take a type suffix, as in "5d".
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def as_number(text: Column) -> Column:
    """The value of a written number; null for any other text."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def is_finite_number(text: Column) -> Column:
    x = as_number(text)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False))


def is_integral_number(text: Column) -> Column:
    x = as_number(text)
    return is_finite_number(text) & F.coalesce(x == F.floor(x), F.lit(False))


def all_values_finite(m: Column) -> Column:
    return F.forall(F.map_values(m), lambda v: v.isNotNull() & is_finite_number(v))


def aligned_value(m: Column, name: str) -> Column:
    """The value under exactly ``name`` as double, 0 when absent."""
    return F.coalesce(F.try_element_at(m, F.lit(name)).try_cast("double"), F.lit(0.0))


def unknown_key_count(m: Column, names: Sequence[str]) -> Column:
    return F.size(F.filter(F.map_keys(m), lambda k: ~k.isin(list(names)))).cast("int")


def json_type(variant_col: str, path: str) -> Column:
    """Type name of the value at ``path`` (e.g. STRING, BIGINT, DECIMAL(4,2))."""
    return F.expr(f"schema_of_variant(variant_get(`{variant_col}`, '{path}'))")

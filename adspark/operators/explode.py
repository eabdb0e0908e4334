"""Generators that turn one landing row into one row per action or pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.functions.columns import fail_if, to_double, to_long

# Fields of one action element, all sent as text.
ACTION_ELEMENT = "struct<action_type:string,value:string,inline:string,`7d_click`:string,`1d_view`:string>"
# Output names of the action measures, keyed by their JSON field.
ACTION_MEASURES = {"value": "value", "inline": "inline", "7d_click": "_7_d_click", "1d_view": "_1_d_view"}


def action_elements(c: str | Column) -> Column:
    """Typed action elements of a JSON array column.

    The array is parsed to strings first, so one bare number does not void
    the whole array; each element is then parsed as an object. NULL,
    non-array text, ``[]`` and elements without ``action_type`` give nothing.
    """
    arr = F.from_json(c if isinstance(c, Column) else F.col(c), "array<string>")
    parsed = F.transform(arr, lambda e: F.from_json(e, ACTION_ELEMENT))
    return F.filter(parsed, lambda s: s["action_type"].isNotNull())



def element_total(column: str | Column, field: str = "value", action_type: str | None = None) -> Column:
    """Sum of one measure over a row's typed action elements, optionally of one type.

    Equals summing the measure over the rows :func:`explode_actions` would
    give for this row: unparseable values are skipped, and the result is
    NULL when no element has a value. Lets an aggregation over landing rows
    total actions without exploding them.
    """
    elements = action_elements(column)
    if action_type is not None:
        elements = F.filter(elements, lambda e: e["action_type"] == F.lit(action_type))
    values = F.filter(F.transform(elements, lambda e: to_double(e[field])), lambda v: v.isNotNull())
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v))

def explode_actions(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """One row per typed action element of ``column``, measures as doubles.

    Adds action_type, value, inline, _7_d_click and _1_d_view.
    """
    keep = df.columns if keep is None else keep
    exploded = df.select(*keep, F.explode(action_elements(column)).alias("_a"))
    measures = [to_double(F.col("_a")[field]).alias(out) for field, out in ACTION_MEASURES.items()]
    return exploded.select(*keep, F.col("_a")["action_type"].alias("action_type"), *measures)


def explode_pairs(df: DataFrame, column: str, value_name: str, value_type: str, keep: list[str] | None = None) -> DataFrame:
    """One row per comma piece of ``key:value,key:value`` text.

    The key is the text before the first colon and the value the text between
    the first and any second colon, untrimmed. Repeated keys give repeated
    rows, NULL gives none, and a piece without a colon fails the load.
    """
    keep = df.columns if keep is None else keep
    exploded = df.select(*keep, F.explode(F.split(F.col(column), ",", -1)).alias("_p"))
    key, raw = pair_key_value(F.col("_p"), column)
    value = to_long(raw) if value_type == "bigint" else to_double(raw)
    return exploded.select(*keep, key.alias("conversion_type"), value.alias(value_name))


def pair_key_value(piece: Column, column: str) -> tuple[Column, Column]:
    """Key and raw value text of one ``key:value`` piece; a piece without ':' fails the load."""
    checked = fail_if(~piece.contains(":"), piece, f"{column} holds a piece without ':'")
    parts = F.split(checked, ":", -1)
    return F.element_at(parts, 1), F.element_at(parts, 2)

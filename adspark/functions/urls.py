"""Query-string parsing for creative landing URLs, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adspark.functions.columns import col


def percent_decode(c: Column) -> Column:
    """Percent-decode as UTF-8 keeping ``+``; text with a broken escape stays as is."""
    kept_plus = F.replace(c, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(kept_plus), c)


def query_string(url: str | Column) -> Column:
    """Text after the first ``?`` and before any ``#``; NULL when there is no ``?``."""
    url = col(url)
    return F.when(url.contains("?"), F.regexp_extract(url, r"(?s)^[^?]*\?([^#]*)", 1))


def parse_query(url: str | Column) -> Column:
    """Map of decoded query parameters; the first of a repeated key wins.

    A piece without ``=`` maps to ``''`` and empty pieces are skipped.
    """
    qs = query_string(url)
    pieces = F.filter(F.split(qs, "&", -1), lambda p: p != "")
    entries = F.transform(
        pieces,
        lambda p: F.struct(
            percent_decode(F.substring_index(p, "=", 1)).alias("key"),
            F.when(p.contains("="), percent_decode(F.regexp_extract(p, "(?s)^[^=]*=(.*)$", 1)))
            .otherwise(F.lit(""))
            .alias("value"),
        ),
    )
    keys = F.transform(entries, lambda e: e["key"])
    first_only = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    return F.when(qs.isNotNull(), F.map_from_entries(first_only))

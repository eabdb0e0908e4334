"""Scalar Column expressions shared by every load, report and analysis.

Everything here returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as an integer metric: optional sign, then digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Text accepted as a decimal metric: digits with an optional fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Unicode White_Space characters, trimmed from name pieces.
WHITE_SPACE = (
    "[\\x{9}-\\x{D}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
# Public address of a post, prefixed to an object story id.
POST_URL_PREFIX = "https://www.facebook.com/"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_long(c: str | Column) -> Column:
    """Lenient integer parse: integer text becomes a long, anything else NULL."""
    c = col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def to_double(c: str | Column) -> Column:
    """Lenient decimal parse: decimal text (exponent allowed) or NULL; a value too large for a double is NULL."""
    c = col(c)
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def fail_if(condition: Column, value: Column, message: str) -> Column:
    """``value``, but the query fails with ``message`` wherever ``condition`` holds."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)


def strict_long(c: str | Column, what: str) -> Column:
    """Integer parse that fails the load on non-integer text; NULL stays NULL."""
    c = col(c)
    return fail_if(c.isNotNull() & ~c.rlike(INTEGER_TEXT), to_long(c), f"{what} is not an integer")


def required(c: Column, what: str) -> Column:
    """Fail the load when a required column is NULL."""
    return fail_if(c.isNull(), c, f"{what} must not be NULL")


def parse_date(c: str | Column, what: str = "date_start") -> Column:
    """Strict ``yyyy-M-d`` date: bad text fails the load, NULL stays NULL."""
    c = col(c)
    d = F.try_to_date(c, "yyyy-M-d")
    return fail_if(c.isNotNull() & d.isNull(), d, f"{what} is not a date")


def lenient_date(c: str | Column) -> Column:
    return F.try_to_date(col(c), "yyyy-M-d")


def row_hash(*cols: str | Column) -> Column:
    """Lower-hex MD5 of the compact JSON array of the values' texts.

    NULL becomes ``null``; booleans ``true``/``false``; dates ``yyyy-MM-dd``.
    Order matters.
    """
    return F.md5(F.to_json(F.array(*[col(c).cast("string") for c in cols])))


def concat_hash(*cols: str | Column) -> Column:
    """MD5 of the bare concatenation; NULL if any part is NULL."""
    return F.md5(F.concat(*[col(c).cast("string") for c in cols]))


def json_scalar(c: str | Column, path: str) -> Column:
    """Scalar at a JSON path, NULL when it is an object or an array; other text that starts with a brace stays."""
    v = F.get_json_object(col(c), path)
    nested = v.rlike(r"^\{[\s\S]*\}\z|^\[[\s\S]*\]\z") & F.get_json_object(v, "$").isNotNull()
    return F.when(~nested, v)


def trim_white_space(c: Column) -> Column:
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def name_piece(name: str | Column, delimiter: str, position: int) -> Column:
    """Piece ``position`` (1-based) of a name split on a literal delimiter, trimmed.

    NULL past the last piece.
    """
    pieces = F.split(col(name), "\\Q" + delimiter + "\\E", -1)
    return trim_white_space(F.try_element_at(pieces, F.lit(position)))


def post_url(story_id: str | Column) -> Column:
    return F.concat(F.lit(POST_URL_PREFIX), col(story_id))


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double, NULL when the divisor is 0 or NULL."""
    b = col(b)
    return F.when(b != 0, col(a).cast("double") / b.cast("double"))


def local_datetime(ts: str | Column, tz: str) -> Column:
    """Wall-clock time of an instant in zone ``tz``, kept as a timestamp."""
    return F.from_utc_timestamp(col(ts), tz)


def month_label(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def iso_date_part(c: str | Column) -> Column:
    """Calendar date of ISO text such as ``2026-04-01T10:00:00+0000``."""
    return F.try_to_date(F.substring(col(c), 1, 10), "yyyy-MM-dd")


def micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))

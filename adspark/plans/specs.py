"""Declarative specs of fact and entity tables and of configurable reports."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Output type of every column name a fact may carry; anything else is text.
FACT_COLUMN_TYPES = {
    "date": "date",
    "clicks": "bigint",
    "impressions": "bigint",
    "reach": "bigint",
    "run_id": "bigint",
    "conversion_count": "bigint",
    "spend": "double",
    "frequency": "double",
    "conversion_value": "double",
    "value": "double",
    "inline": "double",
    "_7_d_click": "double",
    "_1_d_view": "double",
    "_synced": "timestamp",
    "_loaded_at": "timestamp",
}
# Landing columns that may be missing from an insights table.
OPTIONAL_SOURCE_COLUMNS = ("actions", "action_values", "conversions", "conversion_values")
ACTION_COLUMNS = ("action_type", "value", "inline", "_7_d_click", "_1_d_view")
SPARK_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class FactSpec:
    """How one fact table is loaded from its insights landing table.

    ``shape`` is ``metrics`` (one typed row per landing row), ``actions``
    (one row per element of the JSON array in ``source_column``) or
    ``pairs`` (one row per ``key:value`` piece of ``source_column``).
    ``account_type`` is the output type of ``account_id``; the batch scope
    compares parsed integer ids when ``scope_as_text`` is false, else the
    landed text. ``hash_fields`` name the landed texts hashed into
    ``_row_id``; ``required`` output columns fail the load when NULL. Where
    several feeds share a landing table, ``feed`` is this one's value of its
    ``breakdown`` column, and ``feed_column`` names its ``breakdown_value``.
    """

    name: str
    landing: str
    columns: tuple[str, ...]
    hash_fields: tuple[str, ...]
    shape: str = "metrics"
    source_column: str | None = None
    account_type: str = "bigint"
    scope_as_text: bool = False
    required: tuple[str, ...] = ()
    feed: str | None = None
    feed_column: str | None = None

    def column_type(self, name: str) -> str:
        if name == "account_id":
            return self.account_type
        return FACT_COLUMN_TYPES.get(name, "string")

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, SPARK_TYPES[self.column_type(c)], c not in self.required) for c in self.columns]
        )


@dataclass(frozen=True)
class EntitySpec:
    """How one entity table is kept from its snapshot landing table.

    ``mode`` is ``overwrite`` (one current row per id, newest by ``order``)
    or ``versioned`` (validity intervals opened whenever ``tracked`` values
    change between extraction runs). ``columns`` maps each output column to
    its landing column; ``casts`` gives output columns parsed strictly to an
    integer. ``hash_fields`` are landing columns hashed into ``_row_id``.
    """

    name: str
    landing: str
    key: str
    columns: tuple[tuple[str, str], ...]
    hash_fields: tuple[str, ...]
    mode: str = "overwrite"
    order: str = "_time_extracted"
    casts: tuple[str, ...] = ()
    tracked: tuple[str, ...] = ()
    landing_types: tuple[tuple[str, str], ...] = ()
    json_fields: tuple[tuple[str, str, str], ...] = ()
    required: tuple[str, ...] = ()
    consume_source: bool = False

    def output_names(self) -> list[str]:
        return [out for out, _ in self.columns]


@dataclass(frozen=True)
class Field:
    """One report field: an output name, its Spark type and SQL expression."""

    name: str
    type: str
    expression: str
    default: bool = False
    active: bool = False
    description: str = ""


@dataclass(frozen=True)
class RegexFilter:
    """Keep rows where ``dimension`` contains a match of ``pattern`` exactly when ``result``."""

    dimension: str
    pattern: str
    result: bool


@dataclass(frozen=True)
class Conversion:
    """A pivoted action type and the suffix of its output columns."""

    event_name: str
    output_name: str


@dataclass(frozen=True)
class ReportConfig:
    """Configuration of a configurable report."""

    dimensions: tuple[Field, ...]
    metrics: tuple[Field, ...]
    active: bool = True
    model_active: bool = True
    account_ids: tuple[str, ...] = ()
    regexp_filters: tuple[RegexFilter, ...] = ()
    actions: bool = True
    action_values: bool = True
    conversions: tuple[Conversion, ...] = field(default_factory=tuple)
    campaign_delimiter: str = "|"
    ad_set_delimiter: str = "_"
    timezone: str = "UTC"
    image_order: str = "effective_from"

    def selected(self, fields: tuple[Field, ...]) -> list[Field]:
        """Fields flagged default, then those flagged active; each name once."""
        out: list[Field] = []
        seen: set[str] = set()
        for f in [f for f in fields if f.default] + [f for f in fields if f.active]:
            if f.name not in seen:
                seen.add(f.name)
                out.append(f)
        return out

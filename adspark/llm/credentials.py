"""Secrets in texts, with the parts of multipart credentials linked to each other.

Patterns that are convincing alone (assignments, access keys, long hex strings)
are always reported. Weaker parts, such as a user or client id, a bare key-like
token or an endpoint, are reported only where a complementary part lies within
the same scope, which an interval join on buckets of text positions decides.
All work is done by DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from adspark.llm.storage import saved, table, without_clashes

SCOPE = 300
VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@dataclass(frozen=True)
class Kind:
    """``least``: shortest accepted length of ``group``. ``needs``: roles that must all lie in scope of a weak part."""

    name: str
    role: str
    pattern: str
    group: int = 0
    least: int = 1
    needs: tuple[str, ...] = ()


KINDS = (
    Kind("assign", "secret", r"(?i:(password|passwd|secret|token|api_?key))" + VALUE, 2, 6),
    Kind("access", "identifier", r"AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", "secret", r"[0-9a-f]+", 0, 24),
    Kind("identifier", "identifier", r"(?i:(user_?name|user_?id|client_?id|account_?id|access_?key_?id))" + VALUE, 2, 3, ("secret",)),
    Kind("key", "secret", r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=_-])", 0, 32, ("identifier",)),
    Kind("endpoint", "endpoint", r"""[a-z][a-z0-9+]{1,15}://[^\x20\x09-\x0D"'<>]+""", 0, 8, ("identifier", "secret")),
)
BASE = tuple(k.name for k in KINDS if not k.needs)
#: Every reported part needs at least one of these in its text; other texts are not searched further.
HINT = r"(?i:passw(?:or)?d|secret|token|api_?key|user_?(?:name|id)|client_?id|account_?id|access_?key)|AKIA|[0-9a-f]{24}"


def _lengths(text: Column, kind: Kind) -> Column:
    """Per match: characters since the match before, of the match, and of its value."""
    pattern = F.lit(kind.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    zipped = F.arrays_zip(F.slice(F.split(text, kind.pattern, -1), 1, F.size(matches)).alias("gap"), matches.alias("match"), F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"))
    return F.transform(zipped, lambda m: F.struct(F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("size"), F.length(m["value"]).alias("value")))


def parts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per document (row_no, doc_id, text_hash), and one per possible part (row_no, kind_no, start, end).

    Positions count code points, and ``end`` is exclusive.
    """
    text = F.col("text")
    hit = F.coalesce(text.rlike(HINT), F.lit(False))
    found = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.when(hit, F.array(*(_lengths(text, k) for k in KINDS))).alias("found"),
    )
    rows = saved(found)
    matches = rows.select("row_no", F.posexplode("found").alias("kind_no", "matches")).select("row_no", "kind_no", F.posexplode("matches").alias("nth", "m"))
    so_far = W.partitionBy("row_no", "kind_no").orderBy("nth")
    placed = matches.withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(so_far))
    least = F.element_at(F.array(*(F.lit(k.least) for k in KINDS)), F.col("kind_no") + 1)
    return rows.drop("found"), placed.filter(F.col("m.value") >= least).select("row_no", "kind_no", (F.col("end") - F.col("m.size")).alias("start"), "end")


def linked(found: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``found`` without the weak parts that lack a complementary part within ``scope`` characters, or lie on a convincing one.

    Parts are summarised per bucket of positions and role, so a text full of
    parts costs one row per bucket and part, not one per pair.
    """
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("kind_no") + 1)
    known = found.withColumn("role", pick([k.role for k in KINDS])).withColumn("weak", pick([bool(k.needs) for k in KINDS]))
    before = W.partitionBy("row_no").orderBy("start", "kind_no").rowsBetween(W.unboundedPreceding, -1)
    # Counted from the end, this window grows row by row, too, instead of being read anew for each row.
    after = W.partitionBy("row_no").orderBy(F.desc("start"), F.desc("kind_no")).rowsBetween(W.unboundedPreceding, -1)
    strong = lambda c: F.when(~F.col("weak"), F.col(c))
    covered = F.coalesce(F.max(strong("end")).over(before) > F.col("start"), F.lit(False)) | F.coalesce(F.min(strong("start")).over(after) < F.col("end"), F.lit(False))
    known = known.withColumn("covered", covered).filter("not (weak and covered)").drop("covered")
    buckets = lambda low, high: F.explode(F.sequence(F.floor(low / scope), F.floor(high / scope)))
    near = known.withColumn("bucket", buckets(F.col("start"), F.col("end"))).groupBy("row_no", "bucket", F.col("role").alias("other")).agg(F.min("start").alias("low"), F.max("end").alias("high"))
    weak = known.filter("weak").withColumn("bucket", buckets(F.greatest(F.col("start") - scope, F.lit(0)), F.col("end") + scope))
    met = weak.join(near, ["row_no", "bucket"]).filter((F.col("low") <= F.col("end") + scope) & (F.col("high") >= F.col("start") - scope))
    needs = F.element_at(F.array(*(F.array(*map(F.lit, k.needs)) if k.needs else F.array().cast("array<string>") for k in KINDS)), F.col("kind_no") + 1)
    whole = met.groupBy("row_no", "kind_no", "start", "end").agg(F.collect_set("other").alias("others")).filter(F.size(F.array_except(needs, "others")) == 0)
    return known.filter("not weak").select("row_no", "kind_no", "start", "end").union(whole.select("row_no", "kind_no", "start", "end"))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(doc_id, text_hash, spans) for every document; spans are (start, kind_no, kind, end) structs in order of start, then kind.

    Null and empty texts have no spans. Repeated rows each get their own
    result; a null doc_id stays null; other columns are not read.
    """
    rows, found = parts(docs)
    kind = F.element_at(F.array(*(F.lit(k.name) for k in KINDS)), F.col("kind_no") + 1)
    spans = linked(found, scope).groupBy("row_no").agg(F.array_sort(F.collect_list(F.struct("start", "kind_no", kind.alias("kind"), "end"))).alias("spans"))
    return rows.join(spans, "row_no", "left").select("doc_id", "text_hash", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def redacted(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The documents with each secret replaced by its kind in angle brackets; every row and column stays.

    Overlapping spans are replaced once. n_chars, where there is such a column, is the new length.
    """
    given, docs = docs.columns, without_clashes(docs, "__id", "__hash", "__spans")
    found = find_secrets(docs, scope).filter(F.size("spans") > 0).groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).agg(F.first("spans").alias("__spans"))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left")
    text = F.expr("""
        array_join(transform(sequence(0, size(__spans)), i ->
            substring(text, coalesce(array_max(transform(slice(__spans, 1, i), s -> s.end)), 0) + 1,
                greatest(0, if(i = size(__spans), length(text), __spans[i].start) - coalesce(array_max(transform(slice(__spans, 1, i), s -> s.end)), 0)))
            || if(i = size(__spans) or __spans[i].start < coalesce(array_max(transform(slice(__spans, 1, i), s -> s.end)), 0), '', '<' || __spans[i].kind || '>')), '')
    """)
    out = joined.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns).toDF(*given)


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document of a corpus: counts per convincing kind, a digest of their spans, and all spans as text."""
    found = find_secrets(table(spark, base, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(of(k).alias(f"n_{k}") for k in BASE),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )

"""Mixing the sources of a corpus to target weights in blocks of words.

The words of each source form one sequence, cut into blocks of fixed length.
The slots of every output shard are divided among the sources by multinomial
draws, conditioned on what each source still has to give, so that the totals
meet the targets exactly. A source's slots run through a pseudorandom
permutation of its block indices, again and again, so no block is taken twice
before all have been taken once. Slots and blocks meet in a join on (source,
block index), whose keys are unique however large a source is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from adspark.llm.storage import saved, table, without_clashes
from adspark.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"
ROW = "__row"
BLOCK = 64
SHARDS = 64
LANES = 1024
MOST = 3.0
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shares(sizes: np.ndarray, weights: np.ndarray, most: float = MOST) -> np.ndarray:
    """Targets that divide the sum of ``sizes`` by weight, none above ``most`` times its size; what is cut is shared out again."""
    targets, open_ = np.zeros(len(sizes)), sizes > 0
    left = float(sizes.sum())
    while open_.any():
        offer = np.where(open_, left * weights / weights[open_].sum(), 0)
        over = open_ & (offer > most * sizes)
        if not over.any():
            return np.where(open_, offer, targets)
        targets[over] = most * sizes[over]
        left -= targets[over].sum()
        open_ &= ~over
    return targets


@dataclass(frozen=True)
class Plan:
    """Per source: words, target, blocks, and slots in each output shard."""

    sources: list[str | None]
    sizes: np.ndarray
    targets: np.ndarray
    blocks: np.ndarray
    draws: np.ndarray


def plan(totals: list[tuple[str | None, int]], weights: tuple[float, ...] = WEIGHTS, block: int = BLOCK, shards: int = SHARDS, seed: int = 11) -> Plan:
    """Targets and draws from one (source, words) pair per source. ``weights`` repeat over the sources by code point, null last."""
    totals = sorted(totals, key=lambda r: (r[0] is None, r[0] or ""))
    sizes = np.array([n for _, n in totals], np.int64)
    targets = shares(sizes, np.resize(np.array(weights, float), len(sizes)))
    blocks = -(-sizes // block)
    slots = np.minimum(np.rint(blocks * targets / np.maximum(sizes, 1)), np.floor(MOST * blocks)).astype(np.int64)
    rng, left, draws = np.random.default_rng(seed), slots.copy(), []
    for shard in range(shards):
        take = int(left.sum()) // (shards - shard)
        draws.append(_draw(rng, left, take))
        left -= draws[-1]
    return Plan([s for s, _ in totals], sizes, targets, blocks, np.array(draws).reshape(shards, len(sizes)))


def _draw(rng: np.random.Generator, left: np.ndarray, take: int) -> np.ndarray:
    """How many of ``take`` slots each source gets: a multinomial draw, redrawn where a source has no more to give."""
    got = np.zeros(len(left), np.int64)
    while got.sum() < take:
        rest = left - got
        got += np.minimum(rng.multinomial(take - got.sum(), rest / rest.sum()), rest)
    return got


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Image of each ``index`` under a pseudorandom permutation of range(size) that ``key`` selects: a Feistel network, repeated while it leaves the range."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = index.astype(np.uint64), np.ones(len(index), bool)
    while open_.any():
        left, right, h, m, k = out[open_] >> half[open_], out[open_] & mask[open_], half[open_], mask[open_], key[open_].astype(np.uint64)
        for turn in (0xD6E8FEB86659FD93, 0xA5A3564E27F8865B, 0x91E10DA5C79E7B1D, 0xC2B2AE3D27D4EB4F):
            mixed = (right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) * np.uint64(0xFF51AFD7ED558CCD)
            left, right = right, left ^ ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xC4CEB9FE1A85EC53) >> np.uint64(31) & m)
        out[open_] = left << h | right
        open_[open_] = out[open_] >= size[open_].astype(np.uint64)
    return out.astype(np.int64)


def slots(spark: SparkSession, mix: Plan) -> DataFrame:
    """(shard, slot, source_no, pass, block): one row for each slot of the mixture."""
    counts = mix.draws.ravel()
    ends = np.cumsum(counts)
    first = (np.cumsum(mix.draws, axis=0) - mix.draws).ravel()
    width, blocks = max(1, len(mix.sizes)), mix.blocks

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot = batch["id"].to_numpy()
            cell = np.searchsorted(ends, slot, side="right")
            source, turn = cell % width, first[cell] + slot - (ends - counts)[cell]
            again, index = turn // blocks[source], turn % blocks[source]
            yield pd.DataFrame({"shard": cell // width, "slot": slot, "source_no": source, "pass": again, "block": permuted(index, blocks[source], source * 1000 + again)})

    return spark.range(int(counts.sum())).mapInPandas(fill, "shard long, slot long, source_no long, pass long, block long")


def placed(sized: DataFrame, order: str = "doc_id") -> DataFrame:
    """``sized`` (ROW, doc_id, source, size) with ``start``, the number of words of the same source before each document.

    Documents are first summed in lanes, chosen by hash, so that no window holds a whole source;
    those without a doc_id are dealt by their row number.
    """
    lanes = sized.withColumn("lane", F.pmod(F.xxhash64(order, F.when(F.col(order).isNull(), F.col(ROW))), F.lit(LANES)))
    before = W.partitionBy("source").orderBy("lane").rowsBetween(W.unboundedPreceding, -1)
    offsets = lanes.groupBy("source", "lane").agg(F.sum("size").alias("words")).withColumn("base", F.coalesce(F.sum("words").over(before), F.lit(0)))
    within = W.partitionBy("source", "lane").orderBy(order, "size", ROW).rowsBetween(W.unboundedPreceding, -1)
    own = lanes.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    on = own.source.eqNullSafe(offsets.source) & (own.lane == offsets.lane)
    return own.join(offsets, on).select(own["*"], (F.col("base") + F.col("inside")).alias("start")).drop("lane", "inside")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, which tells apart rows without a doc_id or with the same one."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block: int = BLOCK) -> tuple[Plan, DataFrame, DataFrame]:
    """The plan, the sized documents, and the pieces taken: (ROW, doc_id, pass, from_word, words, shard, slot).

    A piece is the part of one block that one document fills. The order of
    documents within a source follows a hash of doc_id. Null and empty texts
    have no words and are never taken; documents without a source form a
    source of their own. Row numbers that ``docs`` brings along are kept. One row per source reaches the driver and goes back as a broadcast.
    """
    docs = docs if ROW in docs.columns else numbered(docs)
    sized = saved(docs.select(ROW, "doc_id", "source", word_count(F.col("text")).alias("size")))
    mix = plan([(r["source"], r["words"]) for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()], weights, block)
    numbers = docs.sparkSession.createDataFrame([(i, s) for i, s in enumerate(mix.sources)], "source_no long, name string")
    known = placed(sized.filter("size > 0")).join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name")))
    last = F.floor((F.col("start") + F.col("size") - 1) / block)
    parts = known.select("source_no", ROW, "doc_id", "start", "size", F.explode(F.sequence(F.floor(F.col("start") / block), last)).alias("block"))
    low = F.greatest(F.col("start"), F.col("block") * block)
    parts = parts.select("source_no", "block", ROW, "doc_id", (low - F.col("start")).alias("from_word"), (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block) - low).alias("words"))
    return mix, sized, parts.join(slots(docs.sparkSession, mix), ["source_no", "block"]).drop("source_no", "block")


def _cut(text: str, starts: list[int], sizes: list[int]) -> list[str]:
    """The given runs of words of ``text``, in order, each with the white space behind it; runs that touch are one.

    The first word of the text also has what stands before it.
    """
    edges, runs = [0, *[m.start() for m in re.finditer(WORD, text)][1:], len(text)], []
    for start, size in sorted(zip(starts, sizes)):
        if runs and runs[-1][1] == start:
            runs[-1][1] += size
        else:
            runs.append([start, start + size])
    return [text[edges[low] : edges[high]] for low, high in runs]


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The documents as the mixture takes them, with the same columns.

    Each pass over a source that takes part of a document gives one row for every
    unbroken stretch it takes, so no text has gaps; n_chars, where there is such a
    column, is its length. What the mixture does not take is left out.
    Rows without a doc_id, or with the same one, are documents of their own.
    The documents are written once, as their row numbers must not change between the two reads.
    """
    given, folder = docs.columns, scratch_dir(docs.sparkSession, "mixture")
    docs = without_clashes(docs, ROW, "__from", "__words", "pass")
    columns = docs.columns
    numbered(docs).write.parquet(folder)
    docs = docs.sparkSession.read.parquet(folder)
    _, _, taken = mixture(docs, weights)
    runs = taken.groupBy(ROW, "pass").agg(F.collect_list("from_word").alias("__from"), F.collect_list("words").alias("__words")).drop("pass")

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, list(s), list(n)) for t, s, n in zip(texts, starts, sizes)], dtype=object)

    out = docs.join(runs, ROW).withColumn("text", F.explode(cut("text", "__from", "__words")))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*columns).toDF(*given)


def mixed_words(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document of a corpus the mixture takes, repeats counted, beside its source's size and target."""
    mix, sized, taken = mixture(table(spark, base, "documents"))
    rows = [(s, int(n), float(t)) for s, n, t in zip(mix.sources, mix.sizes, mix.targets)]
    sources = spark.createDataFrame(rows, "name string, source_size long, target double")
    sums = taken.groupBy(ROW).agg(F.sum("words").alias("taken"))
    return (
        sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .join(sums, ROW, "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )
